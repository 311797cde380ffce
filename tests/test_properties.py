"""Randomised checks of the core operators against plain-Python restatements."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions import measures as M
from matchlens.operators.participants import first_fetch

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

pairs = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 40)), st.one_of(st.none(), st.integers(0, 40))),
                 min_size=1, max_size=60)


def _expected_mean(rows):
    rates = []
    for success, tries in rows:
        if tries == 0:
            rates.append(Decimal(0))
        elif tries is None or success is None:
            continue
        else:
            rates.append(Decimal(success * 100) / Decimal(tries))
    if not rates:
        return None
    mean = sum(rates) / len(rates)
    return float(mean.quantize(Decimal("1e-9"), ROUND_HALF_UP).quantize(Decimal("0.1"), ROUND_HALF_UP))


@SETTINGS
@given(rows=pairs, parts=st.integers(1, 5))
def test_mean_of_rates_matches_exact_arithmetic(spark, rows, parts):
    df = spark.createDataFrame(rows, "s bigint, t bigint").repartition(parts)
    got = df.agg(M.rounded_mean(M.success_rate(F.col("s"), F.col("t")))).first()[0]
    assert got == _expected_mean(rows)


fetches = st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "c"]), st.integers(0, 1), st.integers(1, 4),
                             st.integers(0, 3), st.integers(0, 10_000), st.integers(0, 9)),
                   min_size=1, max_size=80, unique_by=lambda r: r[4])


@SETTINGS
@given(rows=fetches)
def test_first_fetch_keeps_the_earliest_fetch_per_participant(spark, rows):
    df = spark.createDataFrame(rows, "matchId string, slot bigint, batch_id bigint, fetch_pos bigint, "
                                     "response_id bigint, foul bigint").repartition(3)
    got = {(r["matchId"], r["slot"]): (r["batch_id"], r["fetch_pos"], r["response_id"], r["foul"])
           for r in first_fetch(df).collect()}
    best = {}
    for m, slot, b, pos, rid, foul in rows:
        if (m, slot) not in best or (b, pos, rid) < best[(m, slot)][:3]:
            best[(m, slot)] = (b, pos, rid, foul)
    assert got == best
    again = first_fetch(first_fetch(df))
    assert again.count() == len(best)


def test_participant_schema_lists_every_field():
    assert [f.name for f in S.participant_schema().fields] == S.PARTICIPANT_COLUMNS


texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
                                     max_size=12))


@SETTINGS
@given(values=st.lists(st.tuples(texts, texts), min_size=1, max_size=25))
def test_csv_round_trip_keeps_any_text(spark, tmp_path_factory, values):
    from matchlens.sources import history_csv as C

    # Made-up defence history lines whose two text columns carry arbitrary characters.
    rows = [(i + 1, a, b, None, None, None) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, S.history_schema("hist_defence"))
    path = str(tmp_path_factory.mktemp("csv") / "hist_defence")
    C.write_history_csv(df, path, chunk_lines=7)
    back = C.read_history_csv(spark, path, "hist_defence").orderBy("line").collect()
    assert [(r["matchId"], r["blockTry"]) for r in back] == [(a, b) for a, b in values]
