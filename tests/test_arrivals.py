"""Tests for detecting new files in a drop folder from its inventory."""

from gridmill.sources.folder import FileArrivalTracker
from tests.compare import assert_rows


def test_tracks_each_inventory_path_once_without_listing_folder(spark, tmp_path):
    paths = ["a.pdf", "a.pdf", None]
    state_dir = str(tmp_path / "state")

    def load_inventory():
        return spark.createDataFrame(
            [(path, 1) for path in paths], "doc_id string, size_bytes long"
        )

    # The folder does not exist, so any attempt to list it would fail.
    tracker = FileArrivalTracker(
        spark, str(tmp_path / "absent"), state_dir, inventory=load_inventory
    )
    tracker.look()
    paths.append("late/b.pdf")
    tracker.look()

    assert_rows(
        spark.read.parquet(state_dir, recursiveFileLookup=True),
        [("a.pdf",), ("late/b.pdf",)],
    )
