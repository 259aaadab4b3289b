import os

from rillet.operators import payloads
from rillet.plans.common import messages


def tdir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_emotion_counts_sum_to_total(spark):
    from rillet.plans import jobs

    rows = jobs.emotion_inference_job(spark, tdir()).collect()
    total = [r.messages for r in rows if r.emotion == "total"]
    assert total and sum(r.messages for r in rows if r.emotion != "total") == total[0]
    admitted = payloads.require_fields(messages(spark, tdir())).count()
    assert total[0] == admitted
