"""Update jobs and reports for the run ledger."""
