"""The words taken from each source, with repeated rows among them."""

from cohortlab.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size int"


def test_repeated_rows_are_not_taken_all_together(spark):
    rows = [(None, "word " * 50, "a", 0)] * 400 + [(i, "word " * (10 + i % 90), "a", 0) for i in range(200)]
    rows += [(1000 + i, "word " * 70, "b", 0) for i in range(900)] + [(5000, None, None, 0), (5001, "", "c", 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    mix = mix_sources(table, (1, 3)).cache()
    found = mix.groupBy("source").agg({"target": "max", "size": "sum"}).collect()
    taken = {r["source"]: r[1] for r in mix.selectExpr("source", "copies * size as w").groupBy("source").sum("w").collect()}
    assert mix.count() == len(rows)
    for r in found:
        assert abs(taken[r["source"]] - r["max(target)"]) <= 100
    assert mix.filter("copies > 3").isEmpty()

    def outcome(m):
        return sorted(map(str, m.groupBy("doc_id", "text_hash", "copies").count().collect()))

    assert outcome(mix) == outcome(mix_sources(table.repartition(3), (1, 3)))


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
