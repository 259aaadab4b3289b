"""Sources and views that are made anew, model batches, and the jobs launched by name."""

import os
import tempfile

import numpy as np
import pytest

from rillet.operators import payloads
from rillet.sources.tables import read_table
from rillet.streaming import entry

SPEC = '{"message":"VARCHAR","created_at":"TIMESTAMP"}'


def test_defining_a_source_again_replaces_it(spark, tables):
    frames = read_table(spark, tables, "topic_records").where("topic = 'message'")
    payloads.define_source(spark, "made_twice", frames, [("message", "string"), ("event_id", "string")])
    again = payloads.define_source(spark, "made_twice", frames.limit(5), [("message", "string")])
    assert again.columns == ["message", "kafka_header", "kafka_timestamp"]
    assert spark.sql("select count(*) from made_twice").first()[0] == 5
    with pytest.raises(ValueError):
        payloads.define_source(spark, "bad-name", frames, [("message", "string")])
