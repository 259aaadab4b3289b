import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions import avro as A
from rillet.operators import payloads
from rillet.sources.tables import read_table


def tdir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


records = st.lists(
    st.tuples(
        st.integers(min_value=-(2**31), max_value=2**31 - 1),
        st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40),
        st.integers(min_value=-(2**63), max_value=2**63 - 1),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_avro_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a int, s string, b bigint")
    enc = df.select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.concat(A.encode_long("a"), A.encode_string("s"), A.encode_long("b")).alias("value"),
    )
    got = [tuple(r)[2:] for r in payloads.decode_avro(enc, [("a", "int"), ("s", "string"), ("b", "bigint")]).collect()]
    assert sorted(got) == sorted(rows)


def test_json_round_trip_of_the_keyed_table(spark):
    rows = read_table(spark, tdir("odd"), "keyed_rows")
    enc = payloads.encode_json(rows)
    schema = "event_id string, origin_id string, message string, created_at timestamp, inserted_at timestamp, updated_at timestamp"
    back = enc.select(F.from_json("value", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")).select("r.*")
    assert sorted(back.collect(), key=repr) == sorted(rows.collect(), key=repr)
