"""History loading by position and alignment validation, on small made-up histories."""

import pytest

from matchlens import schema as S
from matchlens.operators.history import alignment_check
from matchlens.sources import history_csv as C


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_csv_loads_by_position_whatever_the_header(spark, tmp_path):
    # Made-up defence history with its own header names; values are taken by position.
    _write(tmp_path / "d" / "part-0.csv", "id,a,b,c,d\n007,1,0,3.0,2\nm9,,1,4,\n")
    got = C.read_history_csv(spark, str(tmp_path / "d"), "hist_defence").orderBy("line").collect()
    assert [tuple(r) for r in got] == [(1, "007", "1", "0", "3.0", "2"), (2, "m9", None, "1", "4", None)]


def test_csv_with_an_extra_column_is_rejected(spark, tmp_path):
    # Made-up defence history whose second data line has one field too many.
    _write(tmp_path / "d" / "part-0.csv", "matchId,blockTry,blockSuccess,tackleTry,tackleSuccess\n"
                                          "m1,1,0,3,2\nm2,1,1,4,1,9\n")
    with pytest.raises(Exception):
        C.read_history_csv(spark, str(tmp_path / "d"), "hist_defence").collect()


def _hist(spark, table, rows):
    width = len(S.history_columns(table))
    return spark.createDataFrame([r + (None,) * (width - len(r)) for r in rows], S.history_schema(table))


def test_alignment_check_flags_missing_and_disagreeing_lines(spark):
    hists = {
        "hist_match_detail": _hist(spark, "hist_match_detail", [(1, "a"), (2, "b"), (3, "c")]),
        "hist_shoot": _hist(spark, "hist_shoot", [(1, "a"), (2, "b"), (3, "c")]),
        "hist_pass": _hist(spark, "hist_pass", [(1, "a"), (2, "B"), (3, "c")]),
        "hist_defence": _hist(spark, "hist_defence", [(1, "a"), (2, "b")]),
    }
    got = {r["line"]: tuple(r)[1:] for r in alignment_check(hists).collect()}
    assert got == {2: (True, True, True, True, 2), 3: (True, True, True, False, 1)}
