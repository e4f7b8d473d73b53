"""The toxicity scorer on texts that it has not learned from."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import toxicity
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of which one in six holds an insult (made up), and their labels with odd rows."""
    pick, texts, labels = random.Random(4), [], []
    for key in range(1500):
        words = prose(key, pick.randint(5, 120)).split()
        toxic = int(key % 6 == 0)
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(["Grubnik!", "you absolute zorp", "grubnik"]))
        texts.append((key, " ".join(words), "s"))
        labels.append((key, toxic, None))
    texts += [(9000, None, None), (9001, "", None), (9002, "zorp " * 30_000, None), (9002, "1234 --", None), (None, "grubnik", None)]
    labels += [(9001, None, 1), (None, 1, 0), (0, 0, 0), (77_777, 1, 0)]
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int, score int")


def test_insults_are_found_in_new_texts(labelled):
    docs, labels = labelled
    found = [tuple(r) for r in toxicity.score_toxicity(docs, labels, F.expr("doc_id % 4 != 2")).collect()]
    assert len(found) == docs.count() and all(0 <= score <= 1 for _, score in found)
    held_out = [(key % 6 == 0, score >= 0.3) for key, score in found if key is not None and key < 1500 and key % 4 == 2]
    assert np.mean([hit for toxic, hit in held_out if toxic]) > 0.95
    assert np.mean([hit for toxic, hit in held_out if not toxic]) < 0.01
    assert max(s for key, s in found if key in (9000, 9001)) < 0.3
    assert max(s for key, s in found if key == 9002) >= 0.3 and min(s for key, s in found if key == 9002) < 0.3


def test_streams_agree_and_reruns_repeat(labelled):
    docs, labels = labelled
    runs = [dict(map(tuple, toxicity.score_toxicity(docs.where("doc_id < 1500"), labels, rows_per_stream=n).collect())) for n in (400, 400, 2000)]
    assert runs[0] == pytest.approx(runs[1])
    assert np.mean([(runs[0][k] >= 0.3) == (runs[2][k] >= 0.3) for k in runs[0]]) > 0.97


def test_without_labels_nothing_is_toxic(labelled):
    docs, labels = labelled
    scores = toxicity.score_toxicity(docs, labels.where("toxic = 7")).agg(F.min("score"), F.max("score")).first()
    assert tuple(scores) == pytest.approx((1 / 11, 1 / 11))
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
