"""The digest index against SQL, over several deliveries and with awkward rows."""

import duckdb

from sessionlens.llm.digest_index import COPIES_OF_DOCUMENTS_SQL, DigestIndex, copies_of_documents, text_digests


def test_copies_match_sql(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        expected = set(con.execute(COPIES_OF_DOCUMENTS_SQL).fetchall())
        found = copies_of_documents(spark, folder)
        assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_later_deliveries_are_compared_with_earlier_ones(spark, tmp_dir):
    schema = "doc_id long, text string"
    first = text_digests(spark.createDataFrame([(5, "a  b"), (6, "a b"), (7, "c")], schema))
    second = text_digests(spark.createDataFrame([(1, "a\tb"), (2, "d"), (3, "d ")], schema))
    DigestIndex(spark, f"{tmp_dir}/index", buckets=3).add(first)
    index = DigestIndex(spark.newSession(), f"{tmp_dir}/index")
    assert index.buckets == 3 and index.table().count() == 2
    index.add(second)
    marked = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in index.mark(second).collect()}
    assert marked == {1: (5, 1, False), 2: (2, 1, True), 3: (3, 1, True)}
    index.add(second)
    assert index.table().count() == 4


def test_the_index_is_not_shuffled(spark, tmp_dir, capsys):
    digests = text_digests(spark.createDataFrame([(i, f"text {i % 90}") for i in range(300)], "doc_id long, text string"))
    index = DigestIndex(spark, f"{tmp_dir}/index", buckets=3)
    index.add(digests)
    delivered = digests.select("digest").distinct()
    index._beside(delivered).join(index.table().hint("merge"), "digest", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan


def test_one_row_of_each_odd_text_is_kept(odd_docs, no_docs, spark, tmp_dir):
    index = DigestIndex(spark, f"{tmp_dir}/odd")
    digests = text_digests(odd_docs)
    index.add(digests)
    marked = index.mark(digests).collect()
    assert len(marked) == odd_docs.count()
    kept = [r.digest for r in marked if r.kept]
    assert len(kept) == len(set(kept)) == len({r.digest for r in marked})
    assert [r.keep_id for r in marked if r.doc_id is None] == [None]
    none = text_digests(no_docs)
    index.add(none)
    assert index.mark(none).count() == 0
