"""Encoding archive rows as wire JSON and decoding them again gives the same rows."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.operators.decode import archive_rows, decode_messages
from accesslens.operators.envelopes import encode_access_rows
from accesslens.schema import ACCESS_SCHEMA

texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4_000_000_000_000)),
        texts,
        st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        texts, texts, texts, texts, texts, texts,
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_decode_undoes_encode(spark, values):
    data = [(i, *v) for i, v in enumerate(values)]
    schema = "seq bigint, ms bigint, url string, status int, domain string, remote_addr string, request_body string, request_uri string, xff string, remote_ip string"
    df = spark.createDataFrame(data, schema).withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    df = df.select("seq", *[f.name for f in ACCESS_SCHEMA.fields])
    messages = encode_access_rows(df).select(
        "seq", F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"), F.col("json").alias("value"),
    )
    back = archive_rows(decode_messages(messages))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_flagship_plan_has_one_exchange(spark, capsys):
    from accesslens.plans.jobs import ip_counts
    from tests.conftest import messages_df
    from tests.test_decode import GOLDEN

    ip_counts(messages_df(spark, GOLDEN)).explain(mode="formatted")
    nodes = [line for line in capsys.readouterr().out.splitlines() if line.startswith("(")]
    assert sum(" Exchange" in n for n in nodes) == 1
    assert sum("HashAggregate" in n for n in nodes) == 2
