"""Line parsers, enrichment joins and splits on small invented rows, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from loomwork.session import fresh_output_path
from loomwork.sources import parsers as P

A = "\u0001"


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, line string")


def test_news_parse_drops_short_lines_and_uses_last_segment(spark):
    sep = "ï"
    rows = [
        f"a|b|文化新闻{sep}T1{sep}2019-01-01 00:00:00{sep}body",
        f"文化|科技{sep}T2{sep}t{sep}body",  # keyword only in an earlier segment
        f"x|军事财经{sep}  T3 {sep}t{sep}c{sep}extra",  # two keywords: finance wins by order
        f"x|体育{sep}T4{sep}t{sep}",  # trailing separator: only three fields
        f"x|体育{sep}T5{sep}{sep}c",  # empty time kept
        f"x|军事||{sep}T6{sep}t{sep}c",  # empty segments at the end do not count
    ]
    got = {r["line_no"]: tuple(r)[1:] for r in P.parse_news(lines(spark, rows)).collect()}
    assert got == {1: ("文化", "T1", "2019-01-01 00:00:00", "body"), 3: ("财经", "  T3 ", "t", "c"), 5: ("体育", "T5", "", "c"), 6: ("军事", "T6", "t", "c")}
    codes = {r["line_no"]: r["code"] for r in P.parse_news_codes(lines(spark, rows)).collect()}
    assert codes == {1: 0.0, 3: 1.0, 6: 3.0}


def test_viewers_fail_on_short_line_or_bad_integer(spark):
    ok = P.parse_viewers(lines(spark, ["1,30,M,x,11111,extra", "2,31,F,y,22222"])).collect()
    assert [(r["userid"], r["age"], r["zipcode"]) for r in ok] == [(1, 30, "11111"), (2, 31, "22222")]
    with pytest.raises(Exception, match="fewer than 5"):
        P.parse_viewers(lines(spark, ["1,30,M,x"])).collect()
    with pytest.raises(Exception, match="base-10"):
        P.parse_viewers(lines(spark, ["1,3x,M,x,1"])).collect()


def test_ratings_require_four_fields(spark):
    got = P.parse_ratings(lines(spark, ["1\t2\t3.5\t100", "1\t2\t4\t101\t"])).collect()
    assert [(r["rating"], r["ts"]) for r in got] == [(3.5, 100), (4.0, 101)]
    with pytest.raises(Exception, match="exactly 4"):
        P.parse_ratings(lines(spark, ["1\t2\t3"])).collect()


def test_libsvm_skips_comments_and_fails_on_bad_indices(spark):
    got = P.parse_libsvm(lines(spark, ["1.0 1:2 3:4.5  ", "", "# 1:1 1:1", "0 20:1"]), 20).collect()
    assert [(r["line_no"], r["label"], r["features"][:3], r["features"][19]) for r in got] == [
        (1, 1.0, [2.0, 0.0, 4.5], 0.0),
        (4, 0.0, [0.0, 0.0, 0.0], 1.0),
    ]
    for bad in ["1 3:1 2:1", "1 21:1", "1 0:1", "1 x:1"]:
        with pytest.raises(Exception, match="malformed LIBSVM"):
            P.parse_libsvm(lines(spark, [bad]), 20).collect()


def test_positional_reviews_follow_the_text_parser(spark):
    # Invented review lines: the second has a comma inside a review, which shifts later groups.
    line1 = '[{"UserID":"u1","Rating":"5.0","ReviewTime":"1","Review":"good","MealID":"m1"}]'
    line2 = '[{"UserID":"u2","Rating":"4.0","ReviewTime":"2","Review":"a, b","MealID":"m2"}]'
    line3 = '[{"UserID":"u3","Rating":"3.0","Review":"x:y:z","MealID":"m3"},{"UserID":"u4"}]'
    got = sorted(tuple(r) for r in P.flatten_reviews_positional(lines(spark, [line1, line2, line3])).collect())
    assert got == [
        (1, 0, "u1", "5.0", "1", "good", "m1"),
        (2, 0, "u2", "4.0", "2", "a", None),
        (3, 0, "u3", "3.0", "x", "m3", "u4"),
    ]


def test_json_reviews_quarantine_invalid_lines(spark):
    good = '[{"UserID":"u1","Rating":"5.0","Review":"say \\"hi\\", ok","MealID":"m1"}, {"MealID":"m2"}]'
    bad = '[{"UserID":"u1"'
    obj = '{"UserID":"u1"}'
    rows, quarantine = P.flatten_reviews_json(lines(spark, [good, bad, obj]))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1, 0, "u1", "5.0", None, 'say "hi", ok', "m1"), (1, 1, None, None, None, None, "m2")]
    assert sorted(r["line_no"] for r in quarantine.collect()) == [2, 3]


def _listening(spark):
    plays = lines(spark, [f"u1{A}i1{A}10{A}1", f" u1{A}i1{A}20{A}2{A}", f"u2{A}i1{A}30{A}3", f"u1{A}i2{A}5s{A}4",
                          f"u9{A}i1{A}1{A}1", f"u1{A}i1{A}10{A}1"])
    profiles = lines(spark, ["u1,M,30,1-2,loc", "u1,F,31,2-3,loc2", "u2,F,20,0-1,l", "u3,F,1,2"])
    tracks = lines(spark, [f"i1{A}n a{A}d{A}100{A}L{A}rock,pop", f"i2{A}n{A}d{A}90{A}L{A}"])
    return plays, profiles, tracks


def test_conditions_on_fields_do_not_cut_the_line_again(spark):
    rows = lines(spark, [f" {A}u1{A}t1{A}5{A}7{A}{A} \t", f"u2{A}t2{A}5{A}", None])
    plays = P.parse_plays(rows).where("userid is not null")
    assert [tuple(r) for r in plays.collect()] == [(1, "u1", "t1", 5, 7)]
    assert plays._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def _listening_tables(spark):
    """A folder with two plays, a listener and a track."""
    folder = fresh_output_path(spark, "listening")
    tables = {
        "play_lines": ["u1\x01t1\x015\x011", "u1\x01t1\x017\x012"],
        "profile_lines": ["u1,F,30,low,R1"],
        "track_lines": ["t1\x01A \"song\"\x01, text\x01200\x01R2\x01pop"],
    }
    for name, lines in tables.items():
        spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{folder}/{name}.parquet")
    return folder


def _file_names(spark, folder):
    return {f.rsplit("/", 1)[1] for f in spark.read.format("binaryFile").load(folder).select("path").toPandas()["path"]}
