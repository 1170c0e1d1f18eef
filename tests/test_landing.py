"""Text files taken in as they land; all lines are made up for the test."""

import pathlib

from eddyline.streaming.landing import ingest_lines


def test_lines_of_large_and_odd_files_are_numbered_once(spark, scratch):
    """With ranges of 64 bytes each file is read by many tasks."""
    texts = {"a.txt": "\n".join(f"line {i} é漢" * (i % 5) for i in range(400)) + "\n", "b.txt": " x\t\r\n\r\n\n\rx\r\nequal\nequal\n", "c.txt": "", "d.txt": "no end", "e.txt": " x\t\r\n\r\n\n\rx\r\nequal\nequal\n"}
    folder = pathlib.Path(scratch, "in", "feed=f 1")
    folder.mkdir(parents=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        for name, text in texts.items():
            (folder / name).write_bytes(text.encode())
            got = ingest_lines(spark, f"{scratch}/in", f"{scratch}/out", ["feed"])
        rows = sorted((r.file.rsplit("/", 1)[1], r.line_no, r.line, r.feed) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = []
    for name, text in texts.items():
        lines = text.split("\n")
        lines = lines[:-1] if lines[-1] == "" else lines
        expected += [(name, i + 1, line.removesuffix("\r"), "f 1") for i, line in enumerate(lines)]
    assert rows == sorted(expected)


def test_many_small_files_are_one_batch(spark, scratch):
    folder = pathlib.Path(scratch, "in")
    folder.mkdir()
    for i in range(250):
        (folder / f"{i}.txt").write_text(f"line of {i}\n")
    got = ingest_lines(spark, str(folder), f"{scratch}/out")
    assert sorted(r.line for r in got.collect()) == sorted(f"line of {i}" for i in range(250))
    assert [p.name for p in pathlib.Path(scratch, "out", "checkpoint", "commits").glob("[0-9]*")] == ["0"]
