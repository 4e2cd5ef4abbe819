"""Constraint, deletion and access control jobs for the writing service's export and audit feed."""
