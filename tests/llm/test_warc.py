"""Archives that don't end as they should, and where archives are kept."""

from __future__ import annotations

import zlib

import pytest

from riskloom.llm import warc
from riskloom.llm.work import qualified


def archive(records: int) -> tuple[bytes, list[int]]:
    """One gzip stream, and where the bytes of each record end in it."""
    deflate, data, ends = zlib.compressobj(6, wbits=warc.GZIP), b"", []
    for i in range(records):
        data += deflate.compress(warc._record(i, f"http://site.test/{i}", b"text %d" % i * 50, None)) + deflate.flush(zlib.Z_FULL_FLUSH)
        ends.append(len(data))
    return data + deflate.flush(), ends


def test_cut_off_archives_are_refused(tmp_path):
    data, ends = archive(5)
    source, target = tmp_path / "in.warc.gz", tmp_path / "out.warc.gz"
    source.write_bytes(data)
    warc.normalize_file(str(source), str(target))
    assert len((tmp_path / "out.warc.gz.idx").read_text().splitlines()) == 5
    for cut in (ends[2], ends[2] + 20, ends[4], len(data) - 4):
        source.write_bytes(data[:cut])
        with pytest.raises(EOFError):
            warc.normalize_file(str(source), str(target))


def test_empty_and_joined_archives(tmp_path):
    source, target = tmp_path / "in.warc.gz", tmp_path / "out.warc.gz"
    for data, records in ((b"", 0), (archive(2)[0] + archive(3)[0], 5)):
        source.write_bytes(data)
        warc.normalize_file(str(source), str(target))
        assert len((tmp_path / "out.warc.gz.idx").read_text().splitlines()) == records


def test_paths_without_scheme_follow_the_default_file_system(spark, tmp_path):
    assert qualified(spark, str(tmp_path)) == f"file:{tmp_path}"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    conf.set("fs.viewfs.mounttable.cluster.link./data", f"file:{tmp_path}")
    try:
        assert qualified(spark, "/data/x") == "viewfs://cluster/data/x"
    finally:
        conf.set("fs.defaultFS", before)
