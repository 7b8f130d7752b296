import random

from sparkloom.llm import toxicity
from sparkloom.llm.learning import sample_of_each


def test_two_words_that_only_count_together(spark):
    pick = random.Random(1)

    def row(i):
        first, second = pick.random() < 0.5, pick.random() < 0.5
        words = [f"w{pick.randrange(300)}" for _ in range(15)] + ["alpha"] * first + ["beta"] * second
        return i, " ".join(pick.sample(words, len(words))), int(first and second)

    rows = [row(i) for i in range(3000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:2000], "doc_id long, text string, toxic int"))
    assert sum((model.score(text) >= 0.5) == bool(toxic) for _, text, toxic in rows[2000:]) > 900


def test_a_rare_label_is_sampled_whole(spark):
    rows = spark.range(400_000).selectExpr("id AS doc_id", "'text' AS text", "int(id % 50000 = 7) AS toxic")
    sample = {r.toxic: r["count"] for r in sample_of_each(rows, "toxic", toxicity.SAMPLE_DOCUMENTS).groupBy("toxic").count().collect()}
    assert sample[1] == 8 and 19_000 < sample[0] < 21_000


def test_texts_are_looked_up_for_the_sampled_labels(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "concat(if(id % 4 = 0, 'vile', 'kind'), ' word', id % 7) AS text")
    labels = spark.range(500).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    apart, joined = toxicity.fit_toxicity(labels, docs), toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    assert apart.places == joined.places and abs(apart.score("vile word1") - joined.score("vile word1")) < 1e-3
