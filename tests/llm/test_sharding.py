from collections import defaultdict

from marketlens.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, n_bytes int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def check(rows, limit):
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.shard].append(r.n_bytes)
        sizes[r.shard, "said"] = r.shard_bytes
    shards = [s for s in sizes if isinstance(s, str)]
    for s in shards:
        assert sum(sizes[s]) == sizes[s, "said"]
        assert sizes[s, "said"] <= limit or len(sizes[s]) == 1
        assert not any(o != s and o.startswith(s) for o in shards)
        # a shard exists only because the one it was split from was too large
        assert not s or sum(sum(sizes[o]) for o in shards if o.startswith(s[:-1])) > limit
    return shards


def test_only_large_shards_split(spark):
    rows = [(i, "é" * (i % 90)) for i in range(4000)] + [(None, "x"), (-1, None), (9999, "y" * 5000)]
    got = assign_shards(frame(spark, rows), 2000).collect()
    assert len(got) == len(rows)
    assert len({len(s) for s in check(got, 2000)}) > 1


def test_one_repeated_key_still_splits(spark):
    got = assign_shards(frame(spark, [(7, "abcd")] * 3000), 1000).collect()
    assert len(got) == 3000
    assert len(check(got, 1000)) >= 12


def test_small_and_empty_tables(spark):
    assert [r.shard for r in assign_shards(frame(spark, [(1, "a"), (1, "a")])).collect()] == ["", ""]
    assert assign_shards(frame(spark, [])).collect() == []


def test_files_hold_their_shards(spark, scratch):
    docs = frame(spark, [(i, "t" * 50) for i in range(200)])
    shards = {r.doc_id: "s" + r.shard for r in write_shards(docs, f"{scratch}/shards", 1500).collect()}
    stored = spark.read.parquet(f"{scratch}/shards")
    assert {r.doc_id: r.shard_name for r in stored.collect()} == shards


def test_columns_called_like_the_folders(spark, scratch):
    docs = frame(spark, [(i, "t" * 50) for i in range(20)]).selectExpr("doc_id", "text", "1 shard_name", "2 of_doc", "3 shard_name__doc")
    write_shards(docs, f"{scratch}/shards", 200)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert set(stored.columns) == {*docs.columns, "shard_name_"} and stored.count() == 20
