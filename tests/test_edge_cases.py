"""Decisions that change results: NULL end types, zero tries, rounding, labels, key spelling,
history text typing and unreadable responses."""

import json

import pytest
from pyspark.sql import functions as F

import brute
from matchlens import schema as S
from matchlens.functions import measures as M
from matchlens.functions.values import payload_double, recode_result, typed_field
from matchlens.operators import participants


def _resp(spark, bodies):
    rows = [(i, 1, i, f"m{i}", None, None, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, S.RESPONSES_SCHEMA)


def _element(end_type=0, **extra):
    e = {"matchDetail": {"matchEndType": end_type, "matchResult": "승"}, "shoot": {}, "pass": {}, "defence": {}}
    for section, values in extra.items():
        e[section] = values
    return e


def test_end_type_null_is_kept_and_four_dropped(spark):
    body = json.dumps({"matchInfo": [_element(0), _element(4), _element(None)]})
    rows = participants.ingest_rows(_resp(spark, [body])).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == [0, 2]


def test_rates_zero_tries_and_nulls(spark):
    df = spark.createDataFrame([(0, 0), (0, None), (None, 1), (3, None), (4, 1)], "t bigint, s bigint")
    got = [r[0] for r in df.select(M.success_rate(F.col("s"), F.col("t"))).collect()]
    assert got == [0.0, 0.0, None, None, 25.0]


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_mean_of_rates_rounds_half_away_from_zero(spark, parts):
    df = spark.createDataFrame([(5, 6), (1, 3), (2, 3), (5, 12)], "s bigint, t bigint").repartition(parts)
    got = df.agg(M.rounded_mean(M.success_rate(F.col("s"), F.col("t")))).first()[0]
    assert got == 56.3


def test_recode_whole_values_only(spark):
    df = spark.createDataFrame([("승",), ("승리",), ("win",), (None,), ("패",), ("무",)], "r string")
    assert [r[0] for r in df.select(recode_result(F.col("r"))).collect()] == [
        "win", "승리", "win", None, "lose", "draw"]


def test_goal_penalty_kick_accepts_both_spellings(spark):
    bodies = [json.dumps({"matchInfo": [_element(shoot={"goalPenaltykick": 2})]}),
              json.dumps({"matchInfo": [_element(shoot={"goalPenaltyKick": 3})]})]
    rows = participants.explode(_resp(spark, bodies)).orderBy("response_id").collect()
    assert [r["goalPenaltyKick"] for r in rows] == [2, 3]


def test_history_text_typing(spark):
    df = spark.createDataFrame([("3.0", "007", "2.5", ""), ("-2.5", "x", None, None)],
                               "foul string, matchId string, r string, e string")
    got = df.select(typed_field(F.col("foul"), "foul").alias("foul"), F.col("matchId"),
                    typed_field(F.col("r"), "foul").alias("r"),
                    typed_field(F.col("e"), "foul").alias("e")).collect()
    assert [tuple(r) for r in got] == [(3, "007", 3, None), (-3, "x", None, None)]


def test_history_text_typing_fails_on_words(spark):
    df = spark.createDataFrame([("three",)], "foul string")
    with pytest.raises(Exception, match="non-numeric"):
        df.select(typed_field(F.col("foul"), "foul")).collect()


def test_over_long_result_fails(spark):
    df = spark.createDataFrame([("x" * 33,)], "matchResult string")
    with pytest.raises(Exception, match="longer than 32"):
        df.select(typed_field(F.col("matchResult"), "matchResult")).collect()


def test_unreadable_responses_are_set_aside(spark):
    # Made-up bodies: an error object, an empty list, a gateway page, a null list,
    # truncated JSON, and a kept participant without its shoot section.
    bodies = ['{"error": {}}', '{"matchInfo": []}', "<html>bad gateway</html>", '{"matchInfo": null}',
              '{"matchInfo": [{"matchDetail": {"matchEndType": 0}', json.dumps({"matchInfo": [
                  {"matchDetail": {"matchEndType": 0}, "pass": {}, "defence": {}}]}),
              json.dumps({"matchInfo": [{"matchDetail": {"matchEndType": 4}}]}),
              json.dumps({"matchInfo": [{"matchDetail": {"foul": 1}, "shoot": {}, "pass": {}, "defence": {}}]})]
    r = _resp(spark, bodies)
    bad = {row["response_id"]: row["reason"] for row in participants.bad_responses(r).collect()}
    assert bad == {2: "invalid_json", 3: "match_info_not_array", 4: "invalid_json",
                   5: "element_without_section", 7: "element_without_match_end_type"}
    exploded = participants.explode(r).collect()
    assert [(x["response_id"], x["slot"], x["matchEndType"]) for x in exploded] == [(6, 0, 4)]


def test_copies_of_a_response_count_once(spark):
    body = json.dumps({"matchInfo": [_element(0), _element(1)]})
    rows = [(7, 1, 0, "m", None, None, 200, body)] * 3
    r = spark.createDataFrame(rows, S.RESPONSES_SCHEMA)
    assert participants.explode(r).count() == 2


def test_text_is_kept_exactly(spark):
    body = json.dumps({"matchInfo": [{"matchDetail": {"matchEndType": 0, "controller": " Gamepad",
                                                      "matchResult": "기권"},
                                      "shoot": {}, "pass": {}, "defence": {}}]}, ensure_ascii=False)
    row = participants.explode(_resp(spark, [body])).first()
    assert (row["controller"], row["matchResult"]) == (" Gamepad", "기권")


def test_only_one_whole_json_document_is_good(spark):
    # Made-up bodies; plain Python decides what is valid.
    good = '{"matchInfo": []}'
    bodies = [good, good + " <html>", good + good, good + ", {}", "{'matchInfo': []}", '{"error": {"name": "x"}}',
              '{"error": 1} x', "5", '"text"', "<html>", "", '{"matchInfo": [', '{"matchInfo": 3}', '{"matchInfo": null}',
              '{"matchInfo": [], "x": NaN}', '{"matchInfo": [], "x": -Infinity}', '{"matchInfo": [], "x": +INF}', '{"x": NaN}']
    rows = [(i, 1, i, "m", None, None, 200, b) for i, b in enumerate(bodies)]
    got = {r["response_id"]: (r["outcome"], r["reason"])
           for r in participants.outcomes(spark.createDataFrame(rows, S.RESPONSES_SCHEMA)).collect()}
    assert got == {i: brute.classify(b)[:2] for i, b in enumerate(bodies)}


def test_numbers_in_other_notations_are_not_numbers(spark):
    df = spark.createDataFrame([(t,) for t in ("7.5", "7.5d", "3f", "NaN", "inf", "0x1p3", "")], "t string")
    assert [r[0] for r in df.select(payload_double(F.col("t"))).collect()] == [7.5] + [None] * 6
