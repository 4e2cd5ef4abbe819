"""Tests for recursive file listing: completeness, parallelism and directory pruning."""

from unittest.mock import patch

import pytest

from addrforge.sources import listing
from addrforge.sources.face_files import EXPORT_MARKER, FILE_SUFFIX, list_face_files
from addrforge.sources.postal_files import list_postal_files
from tests.support import to_sorted_tuples, write_tree


@pytest.fixture
def levels():
    """Capture the DataFrame of entries listed at each directory depth during the test."""
    captured_levels = []
    original_stage = listing.stage_measured

    def capture_level(df, **aggregations):
        level, metrics = original_stage(df, **aggregations)
        captured_levels.append(level)
        return level, metrics

    with patch.object(listing, "stage_measured", capture_level):
        yield captured_levels


def face_folders(spark, root):
    return [
        path.split("/")[1]
        for (path,) in to_sorted_tuples(list_face_files(spark, root), "path")
    ]


def test_partition_style_directories_do_not_exclude_siblings(spark, tmp_path):
    folders = ["RJ", "SP", "edition=20240101", "export=00000001", "export=00000002"]
    tree = {f"faces/{name}/1100001{FILE_SUFFIX}": b"{}" for name in folders}
    tree |= {f"postal/{name}/cepaberto.csv": b"" for name in folders}
    root = write_tree(tmp_path, tree)
    assert face_folders(spark, root) == folders
    assert list_postal_files(spark, root).count() == len(folders)


def test_export_marker_excludes_only_superseded_and_draft_exports(spark, tmp_path):
    included = ["SP", "edition=20240101", "export=00000002"]
    excluded = ["export=00000001", "export=00000003.0f3a.draft"]
    tree = {f"faces/{name}/1100001{FILE_SUFFIX}": b"{}" for name in included + excluded}
    assert (
        face_folders(
            spark, write_tree(tmp_path, tree | {f"faces/{EXPORT_MARKER}": b""})
        )
        == included
    )


def test_tree_with_single_top_level_directory_is_listed_in_parallel(
    spark, tmp_path, levels
):
    tree = {f"only/one/{n // 4}/{n % 2}/{n}.txt": b"x" * n for n in range(160)}
    (tmp_path / "only" / "empty").mkdir(parents=True)
    files = listing.list_tree(spark, write_tree(tmp_path, tree))
    assert dict(to_sorted_tuples(files, "path", "size")) == {
        path: len(data) for path, data in tree.items()
    }
    rows_per_task = to_sorted_tuples(
        levels[-1].groupBy("_metadata.file_name").count(), "count"
    )
    assert (
        len(levels) == 5
        and len(rows_per_task) > 1
        and max(rows_per_task)[0] < 0.7 * len(tree)
    )


def test_listing_prunes_other_states_and_nested_directories(spark, tmp_path, levels):
    paths = [
        "postal/aa/cepaberto.csv",
        "postal/aa/old/cepaberto.csv",
        "postal/BB/cepaberto.csv",
    ]
    files = list_postal_files(
        spark, write_tree(tmp_path, dict.fromkeys(paths, b"1")), ["AA"]
    )
    assert to_sorted_tuples(files, "path") == [(paths[0],)]
    listed_paths = {
        path for level in levels for (path,) in to_sorted_tuples(level, "path")
    }
    assert listed_paths == {"postal/aa/", "postal/BB/", "postal/aa/old/", paths[0]}
