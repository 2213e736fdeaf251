import gzip
import hashlib

from pyarrow import fs

from marketlens.llm.warc import normalise_archives, read_records, write_archives

SCHEMA = "page_id long, url string, html string, archive string, offset int"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x", 1) for i, u, h in rows], SCHEMA)


def test_round_trip(spark):
    long = "<p>é日</p>" * 400
    rows = [(1, "http://a.example/x y\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.0\r\n\r\nWARC-Type: none\r\n\r\n"),
            (8, "u", "z" * 3_000_000), (9, "u", long + "!"), (10, "u", long), (10, "u", long)]
    index = normalise_archives(write_archives(pages(spark, rows)))
    got = {}
    for r in read_records(index).collect():
        got.setdefault(int(r.record_id[10:-1]), []).append(r)
    assert sum(map(len, got.values())) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        r = got[i][0]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:10>") if i in (1, 2) else ("response", None))


def test_each_record_is_a_member_and_the_sidecar_names_it(spark):
    index = normalise_archives(write_archives(pages(spark, [(i, f"u{i}", f"text {i}") for i in range(40)])))
    for archive in {r.archive for r in index.collect()}:
        system, path = fs.FileSystem.from_uri(archive)
        data = system.open_input_stream(path, compression=None).read()
        lines = system.open_input_stream(path + ".idx").read().decode().splitlines()
        at = 0
        for line in lines:
            offset, length, record_id, *_ = line.split("\t")
            assert int(offset) == at
            at += int(length)
            assert record_id.encode() in gzip.decompress(data[int(offset):at])
        assert at == len(data)


def test_foreign_archive_of_several_members(spark, scratch):
    # an archive made up for the test, with a record that has no HTTP part
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    with open(f"{scratch}/a.warc.gz", "wb") as out:
        out.write(gzip.compress(record % 1) + gzip.compress(record % 2 + record % 3))
    index = normalise_archives(spark.createDataFrame([(f"{scratch}/a.warc.gz",)], "archive string")).collect()
    assert [r.record_id for r in index] == ["<urn:x:1>", "<urn:x:2>", "<urn:x:3>"]


def test_empty_table_and_null_ids(spark):
    assert read_records(normalise_archives(write_archives(pages(spark, [])))).count() == 0
    odd = read_records(normalise_archives(write_archives(pages(spark, [(None, None, "a" * 2000)] * 2)))).collect()
    assert [r.record_type for r in odd] == ["response"] * 2


def test_white_space_in_urls_is_written_as_utf8(spark):
    archives = write_archives(pages(spark, [(1, "http://a.example/x\u2003y z", "a")]))
    system, path = fs.FileSystem.from_uri(archives.first().archive)
    assert b"http://a.example/x%E2%80%83y%20z\r\n" in gzip.decompress(system.open_input_stream(path, compression=None).read())
