"""What the trees learn from."""

from recsift.llm import personal_data


def test_every_candidate_of_all_documents_is_an_example(spark):
    # Made-up numbers for the test.
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('call +49 30 1234', 100 + id % 900, ' or 12345678', 10 + id % 90) as text")
    scans = personal_data.scanned(docs)
    assert personal_data.examples(scans).agg({"n": "sum"}).first()[0] == 18000
