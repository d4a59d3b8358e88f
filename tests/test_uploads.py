"""Following an upload folder, and decoding large sheets in batches."""

import pathlib

from basketry.sources import workbooks
from basketry.streaming import uploads
from tests.test_models import _workbook

# Invoice lines made up for the test.
MUG = ["1", "10", "mug", 3, 45658.5, 2.5, 7.0, "France"]
BAG = ["2", "20", "bag", 1, 45659.5, 4.0, 8.0, "France"]
LAMP = ["3", "30", "lamp", 2, 45660.5, 9.0, 9.0, None]


def test_uploads_survive_restarts_repeats_and_bad_files(spark, scratch_dir):
    folder = pathlib.Path(scratch_dir, "in")
    folder.mkdir()
    store, checkpoint = f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"

    def catch_up():
        uploads.follow_uploads(uploads.watch_folder(spark, str(folder), 1), store, checkpoint).awaitTermination()
        return sorted((r.InvoiceNo, r.CustomerID, r.TotalPrice) for r in uploads.purchases(spark, store).collect())

    (folder / "a.xlsx").write_bytes(_workbook([(2, MUG), (3, MUG), (4, [*MUG[:6], None, "France"]), (5, [*BAG[:3], -1, *BAG[4:]])]))
    (folder / "b.xlsx").write_bytes(b"no workbook")
    assert catch_up() == [("1", "7", 7.5)]
    (folder / "c.txt").write_bytes(_workbook([(2, BAG), (3, MUG), (4, LAMP)]))
    whole = [("1", "7", 7.5), ("2", "8", 4.0), ("3", "9", 18.0)]
    assert catch_up() == whole
    assert catch_up() == whole
    assert [r.path.rpartition("/")[2] for r in uploads.unreadable_files(spark, store).collect()] == ["b.xlsx"]

    # A micro-batch that runs again after a failure changes nothing.
    again = spark.read.format("binaryFile").load(f"{folder}/c.txt")
    uploads.store_uploads(again, store, 2)
    assert sorted((r.InvoiceNo, r.CustomerID, r.TotalPrice) for r in uploads.purchases(spark, store).collect()) == whole


def test_sheets_are_handed_on_in_batches(monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_PER_BATCH", 10)
    content = _workbook([(number, MUG) for number in range(2, 27)])
    batches = list(workbooks._decode_upload("a", content))
    assert [len(batch) for batch in batches] == [10, 10, 5]
    assert [row for batch in batches for row in batch.column(1).to_pylist()] == list(range(2, 27))
