"""Edge cases of the loaders and operators on small rows built here (all invented for the tests)."""

from __future__ import annotations

import os

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import index_tokens, word_tokens
from tessera.operators import flights as FL
from tessera.operators import text as T
from tessera.operators.ordering import with_row_number, with_running_offset
from tessera.sources import dimensions as D
from tessera.sources.bikes import load_stations, load_trips, trip_rejects
from tessera.sources.flights import flight_rejects, load_flights
from tessera.sources.mail import crawl, load_crawl_output
from tessera.sources.points import parse_points, point_rejects

GOOD = "2008,3,4,2,935,900,1150,1110,UA,17,N100,135,130,110,40,35,AAP,SAP,800,10,15,0,,0,20,0,5,0,15"
CANCELED = "2008,3,5,3,NA,900,NA,1110,UA,17,N100,NA,130,NA,NA,NA,AAP,SAP,800,NA,NA,1,B,0,NA,NA,NA,NA,NA"


def lines_df(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_word_and_index_tokens(spark):
    df = spark.createDataFrame([(" a, b.",), ("",), ("...",), ("o'er été It's",)], "s string")
    got = [r[0] for r in df.select(word_tokens("s")).collect()]
    assert got == [["a", "b"], [], [], ["o", "er", "t", "it", "s"]]
    idx = [r[0] for r in df.select(index_tokens("s")).collect()]
    assert idx[3] == ["o'er", "t", "it's"]


def test_crawl_flattens_and_trims(spark):
    files = spark.createDataFrame([("mail/1/ham/a b.txt", "  x \r\n y\r\n"), ("mail/1/spam/e.txt", " \r\n ")],
                                  "path string, contents string")
    assert [tuple(r) for r in crawl(files).collect()] == [("a b.txt", "x y")]
    back = spark.createDataFrame([("(a,b,c)",), ("no parens",), ("(x, y )",)], "value string")
    assert [tuple(r) for r in load_crawl_output(back).collect()] == [("a", "b,c"), ("x", "y")]


def test_flight_lines_classification(spark):
    header = "Year,Month,DayofMonth"
    short = ",".join(GOOD.split(",")[:28])
    empty_last = GOOD[: GOOD.rfind(",")] + ","
    bad_numbers = GOOD.replace(",800,", ",abc,").replace(",935,", ", 15,").replace(",1150,", ",12.5,")
    extra = GOOD + ",x,y"
    df = lines_df(spark, [header, GOOD, CANCELED, short, empty_last, bad_numbers, "", header, extra])
    flights = {r["line_no"]: r for r in load_flights(df).collect()}
    assert sorted(flights) == [2, 3, 6, 9]
    assert flights[6]["distance"] == -1 and flights[6]["times"]["depTime"] == -1
    assert flights[6]["times"]["arrTime"] == -1
    assert flights[3]["canceled"] == 1 and flights[3]["times"]["depTime"] == -1
    assert flights[2]["date"]["dayOfWeek"] == 2 and flights[2]["times"]["actualElapsedTime"] == 135
    assert flights[2]["lateAircraftDelay"] == 15 and flights[2]["cancellationCode"] == ""
    rejects = {r["line_no"]: r["reason"] for r in flight_rejects(df).collect()}
    assert rejects == {4: "short", 5: "empty_last", 7: "short"}


def test_delay_shares_use_all_scheduled_minutes(spark):
    delayed = GOOD.replace(",130,", ",100,").replace(",20,0,5,0,15", ",10,0,0,0,0")
    plain = CANCELED.replace(",130,", ",100,")
    shares = FL.monthly_delay_shares(load_flights(lines_df(spark, [delayed, plain]))).collect()
    assert len(shares) == 1 and shares[0]["carrier_pct"] == pytest.approx(5.0)


def test_airport_csv_rules(spark):
    rows = ['"iata","airport","city","state","country","lat","long"',
            '"AAP","North ""Big"" Field, East",NA,NA,"USA",40.5,-120.25',
            '"BAP","Six",NA,NA,"USA",40.5',
            '"CAP","Eight",NA,NA,"USA",40.5,-1,',
            '"DAP","Bad lat",NA,NA,"USA",NA,-1']
    df = spark.createDataFrame(list(enumerate(rows, 1)), "line_no int, line string")
    got = D.load_airports(df).collect()
    assert len(got) == 1
    assert got[0]["airport"] == 'North "Big" Field, East' and got[0]["city"] == "NA"
    assert got[0]["latitude"] == pytest.approx(40.5)


def test_carriers_and_planes(spark):
    carriers = spark.createDataFrame([(1, "Code,Description"), (2, '"UA","Upland Air, Inc."'), (3, '"UB"')],
                                     "line_no int, line string")
    assert [tuple(r) for r in D.load_carriers(carriers).collect()] == [(2, "UA", "Upland Air, Inc.")]
    planes = spark.createDataFrame(
        [(1, "tailnum,type,manufacturer,issue_date,model,status,aircraft_type,engine_type,year"), (2, "N100"),
         (3, "N200,Corp,ACME,01/15/1990,M-1,Valid,Fixed Wing,Jet,None"),
         (4, "X300,Corp,ACME,01/15/1990,M-1,Valid,Fixed Wing,Jet,1990"),
         (5, "N400,Corp,ACME,01/15/1990,M-1,Valid,Fixed Wing,Jet,0000")], "line_no int, line string")
    got = {r["line_no"]: r for r in D.load_planes(planes).collect()}
    assert sorted(got) == [2, 3, 5]
    assert got[2]["year"] == 0 and got[2]["kind"] == ""
    assert got[3]["year"] == -1 and got[5]["year"] == 0


def test_phrase_and_sliding_bigrams(spark):
    df = lines_df(spark, ["a b c", "d"])
    assert [(r["ngram"], r["n"]) for r in T.top_phrases(df, "% %", 10).collect()] == [("a b", 1)]
    grams = [tuple(r) for r in T.sliding_ngrams(df, 2).orderBy("pos").collect()]
    assert grams == [(1, "a b"), (2, "b c"), (3, "c d")]


@pytest.mark.parametrize("n", [2, 3])
def test_sliding_ngrams_across_partitions(spark, n):
    rnd = random.Random(n)
    words = ["w%d" % rnd.randrange(7) for _ in range(120)]
    lines, i = [], 0
    while i < len(words):
        k = rnd.randrange(0, 6)
        lines.append(" ".join(words[i:i + k]))
        i += k
    df = spark.createDataFrame([("f%d" % (j % 3), j, s) for j, s in enumerate(lines)],
                               "file_name string, line_no int, line string")
    ordered = [w for _, _, s in sorted(((f"f{j % 3}", j, s) for j, s in enumerate(lines))) for w in s.split()]
    expected = [(p + 1, " ".join(ordered[p:p + n])) for p in range(len(ordered) - n + 1)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the sorted lines in many small partitions
    spark.conf.set("spark.sql.shuffle.partitions", "25")
    try:
        grams = T.sliding_ngrams(df, n)
        assert [tuple(r) for r in grams.orderBy("pos").collect()] == expected
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_global_row_number_and_offsets(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(50), rnd.randrange(5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, w int").repartition(7)
    got = with_row_number(df, [F.col("k"), F.col("w")]).select("rank", "k", "w").collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 501))
    by_rank = [(r["k"], r["w"]) for r in sorted(got, key=lambda r: r["rank"])]
    assert by_rank == sorted(rows)
    uniq = spark.createDataFrame([(i, i % 4) for i in range(100)], "k int, w int").repartition(5)
    offs = {r["k"]: r["start"] for r in with_running_offset(uniq, [F.col("k")], "w", "start").collect()}
    running = 0
    for i in range(100):
        assert offs[i] == running
        running += i % 4


def test_positional_dates_and_trip_rejects(spark):
    rows = ["trip_id,starttime",
            "1,6/28/2013 9:05,6/28/2013 9:15,7,600,5,Elm St,6,Oak St,Customer,,",
            "2,2013-06-28 9:05:10,6/28/2013 9:15,7,600,5,Elm St,6,Oak St,Customer,,",
            "3,6/28 9:05,6/28/2013 9:15,7,600,5,Elm St,6,Oak St,Customer,,",
            '4,6/28/2013 9:05,6/28/2013 9:15,7,"1,234",5,Elm St,6,Oak St,Customer,,']
    df = lines_df(spark, rows, "trips.csv")
    got = {r["tripId"]: r for r in load_trips(df).collect()}
    assert sorted(got) == [1, 2]
    assert got[1]["startTime"]["hms"]["second"] == 0 and got[1]["gender"] == "" and got[1]["birthday"] == ""
    assert got[2]["startTime"]["ymd"]["month"] == 2013 and got[2]["startTime"]["hms"]["second"] == 10
    assert {r["line_no"]: r["reason"] for r in trip_rejects(df).collect()} == {4: "bad_datetime", 5: "bad_int"}


def test_station_rules(spark):
    rows = [(1, "id,name,latitude,longitude,dpcapacity,landmark,online date"),
            (2, "5,Elm St,41.87,-87.62,19,30,6/28/2013"),
            (3, "6,Elm St, Oak Ave,41.87,-87.62,19,30,6/28/2013"),
            (4, "7,Pine,41.87,-87.62,NA,30,6/28/2013"),
            (5, "8,Ash,41.8x7,-87.62,10,30,6/28/2013")]
    got = load_stations(spark.createDataFrame(rows, "line_no int, line string")).collect()
    assert [r["id"] for r in got] == [5] and got[0]["onlineDate"]["month"] == 6


def test_points(spark):
    df = spark.createDataFrame(
        [("points/training/b0.txt", 1, "[1.5,2.0]"), ("points/training/b0.txt", 2, "1.0,2.0"),
         ("points/test/b0.txt", 1, "(CA,[1.5,-2])"), ("points/test/b0.txt", 2, "(ca,[1,2])"),
         ("points/test/b0.txt", 3, "(AK,[0,0])")], "file_name string, line_no int, line string")
    got = {(r["file_name"], r["line_no"]): r for r in parse_points(df).collect()}
    assert got[("points/test/b0.txt", 1)]["label_id"] == 5 and got[("points/test/b0.txt", 3)]["label_id"] == 0
    assert got[("points/training/b0.txt", 1)]["x"] == 1.5
    assert {r["reason"] for r in point_rejects(df).collect()} == {"malformed", "unknown_label"}


def test_tokenize_keep_empty_modes(spark):
    from tessera.operators.arrays import array_fold
    from tessera.operators.text import remove_stop_words, tokenize

    df = spark.createDataFrame([(1, " a, b."), (2, ""), (3, "..."), (4, "it's, ok")], "id int, line string")
    words = tokenize(df, keep_empty=True).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))))
    got = {r[0]: [w for _, w in r[1]] for r in words.collect()}
    assert got[1] == ["", "a", "b"] and got[2] == [""] and 3 not in got
    idx = {r["pos"]: r["word"] for r in tokenize(df.filter("id = 4"), kind="index", keep_empty=True).collect()}
    assert idx == {0: "it's", 1: "", 2: "ok"}
    plain = [r["word"] for r in tokenize(df.filter("id = 1")).orderBy("pos").collect()]
    assert plain == ["a", "b"]
    toks = spark.createDataFrame([("the",), ("love",), ("2024",), ("a1",)], "word string")
    assert sorted(r[0] for r in remove_stop_words(toks, ["the"]).collect()) == ["a1", "love"]
    keys = spark.createDataFrame([(i,) for i in range(5)], "k int")
    assert [r["total"] for r in array_fold(keys, "k").orderBy("i").collect()] == [15, 615, 1215, 1815, 2415]


def test_crawl_from_folder_decodes_names(spark, tmp_path):
    # Mail files made up for the test.
    ham = tmp_path / "mail" / "b0" / "ham"
    ham.mkdir(parents=True)
    (ham / "a b.txt").write_bytes(b"Subject: x \r\n y\r\n")
    (ham / "c+d.txt").write_bytes(b"Subject: q\n")
    (ham / "empty.txt").write_bytes(b"")
    from tessera.sources.mail import read_mail_folder

    files = read_mail_folder(spark, str(tmp_path / "mail" / "*" / "*" / "*.txt"))
    got = sorted(tuple(r) for r in crawl(files).collect())
    assert got == [("a b.txt", "Subject: x y"), ("c+d.txt", "Subject: q")]


def test_phrase_patterns_and_search_terms(spark):
    from tessera.functions.text import wildcard_phrase_regex

    assert wildcard_phrase_regex("% Love  %") == r"[A-Za-z0-9_']+\s+love\s+[A-Za-z0-9_']+"
    assert wildcard_phrase_regex("%. (%)") == r"[A-Za-z0-9_']+\.\s+\([A-Za-z0-9_']+\)"
    df = lines_df(spark, ["O'er the hill. (yes) and o'er  the dale", "Thou art my Love", "glove thy hand"])
    got = [(r["ngram"], r["n"]) for r in T.top_phrases(df, "o'er the %", 5).collect()]
    assert got == [("o'er  the dale", 1), ("o'er the hill", 1)]
    assert [(r["ngram"]) for r in T.top_phrases(df, "%. (%)", 5).collect()] == ["hill. (yes)"]
    assert [r["line_no"] for r in T.search_terms(df, ["love"], []).collect()] == [2, 3]
    assert [r["line_no"] for r in T.search_terms(df, ["love"], ["thou", "thy"]).collect()] == [2, 3]
    assert [r["line"] for r in T.search_terms(df, ["art"], []).collect()] == ["thou art my love"]


def test_filtered_index_drops_stop_words_and_numbers(spark):
    docs = spark.createDataFrame([("d1", "The cat and 42 cats, it's 4x4"), ("d2", "the CAT")], "doc_id string, text string")
    words = {r["word"]: (r["n_docs"], r["total"]) for r in
             T.inverted_index(docs, stop_words=["the", "and"], drop_numbers=True).collect()}
    assert words == {"cat": (2, 2), "cats": (1, 1), "it's": (1, 1), "4x4": (1, 1)}


def test_sort_directions(spark):
    counts = spark.createDataFrame([("bb", 2), ("a", 5), ("ccc", 1)], "word string, n long")
    assert [r["word"] for r in T.sort_by_count(counts).orderBy("rank").collect()] == ["ccc", "bb", "a"]
    assert [r["word"] for r in T.sort_by_count(counts, False).orderBy("rank").collect()] == ["a", "bb", "ccc"]
    assert [r["word"] for r in T.sort_by_length(counts).orderBy("rank").collect()] == ["ccc", "bb", "a"]
    assert [r["word"] for r in T.sort_by_length(counts, True).orderBy("rank").collect()] == ["a", "bb", "ccc"]


def test_line_formats(spark):
    from tessera.functions.format import fixed_width_line, pair_line

    df = spark.createDataFrame([("love", 12)], "word string, n long")
    row = df.select(pair_line(F.col("word"), F.col("n")).alias("p"),
                    fixed_width_line([F.col("word"), F.col("n")], [-8, 5]).alias("f")).first()
    assert row["p"] == "(love,12)" and row["f"] == "love        12"


def test_hot_words_are_stored_in_blocks(spark, tmp_path, monkeypatch):
    from tessera.operators import index

    monkeypatch.setattr(index, "BLOCK", 8)
    docs = spark.createDataFrame([(f"d{i:03}", "the " * (i % 5 + 1) + f"w{i % 7}") for i in range(100)] + [("d000", "The end"), ("x", "")],
                                 "doc_id string, text string")
    index.write_index(docs, str(tmp_path / "index"))
    stored = spark.read.parquet(str(tmp_path / "index" / "blocks"))
    assert stored.filter("word = 'the'").count() >= 13 and stored.filter("size(postings) > 8").isEmpty()
    entry = index.look_up(spark, str(tmp_path / "index"), "The")
    assert "PushedFilters: [In(word, [the])" in entry._jdf.queryExecution().toString() or \
        "EqualTo(word,the)" in entry._jdf.queryExecution().toString()
    expected = T.inverted_index(docs).filter("word = 'the'").collect()
    assert entry.select("word", "n_docs", "total", "postings").collect() == expected
    assert index.search(spark, str(tmp_path / "index"), ["end", "nothing"]).select("doc_id", "matched").collect() == [("d000", 1)]


def test_sequence_files_keep_every_character(spark, tmp_path):
    from tessera.storage import read_pairs, write_pairs

    values = ["", " a\r\n\tb ", "\x00\x01", "é😀", "line\n" * 50_000, "same", "same"]
    write_pairs(spark.createDataFrame([(f"m/{i}", v) for i, v in enumerate(values)], "k string, v string").repartition(5),
                "k", "v", str(tmp_path / "pairs"))
    assert len([f for f in os.listdir(tmp_path / "pairs") if f.startswith("part-")]) == 1
    assert sorted(tuple(r) for r in read_pairs(spark, str(tmp_path / "pairs")).collect()) == [(f"m/{i}", v) for i, v in enumerate(values)]


def test_long_white_space_and_long_quoted_fields(spark):
    from tessera.functions.text import flatten_line_breaks
    from tessera.sources.dimensions import load_carriers

    text = "a" + " " * 200_000 + "b \r\n c"
    assert spark.createDataFrame([(text,)], "t string").select(flatten_line_breaks("t")).first()[0] == text[:-6] + "b c"
    lines = spark.createDataFrame([(1, "Code,Description"), (2, '"XX","' + "d, " * 70_000 + '"')], "line_no int, line string")
    assert len(load_carriers(lines).first()["description"]) > 200_000


@pytest.mark.parametrize("fmt", ["text", "csv", "tsv", "sequence"])
def test_format_copies_are_exact(spark, tmp_path, fmt):
    from tessera.plans.bike_jobs import read_format, write_format

    values = [" a ", "", None, "\\N", "\\NN", "x\ry", 'q"q', "b\\", "a|b,c\td", "\\"]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    write_format(rows, str(tmp_path / fmt), fmt)
    assert dict(tuple(r) for r in read_format(spark, str(tmp_path / fmt), fmt, "i int, v string").collect()) == dict(enumerate(values))


FLOWN = ("file_name string, line_no int, date struct<year:int,month:int,dayOfMonth:int>, times struct<crsDepTime:int,crsArrTime:int,arrDelay:int,"
         "depDelay:int>, origin string, dest string, canceled int, diverted int")


def shuffled_columns(df):
    """The columns, with their types, that each shuffle of the plan carries."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        output, children = node.output(), node.children()
        if node.nodeName() == "Exchange":
            found.append({output.apply(i).name(): output.apply(i).dataType().typeName() for i in range(output.size())})
        nodes += [children.apply(i) for i in range(children.size())]
    return found


def test_missed_connections_by_hand(spark):
    """Late flights at midnight, over several days, to their own origin and to places without departures."""
    rnd, rows = random.Random(5), []
    for i in range(300):
        origin, dest = rnd.choice(["A", "A", "B", "C"]), rnd.choice(["A", "A", "B", "D"])
        out, back = rnd.choice([0, 5, 1200, 2330, 2359]), rnd.choice([0, 10, 1230, 2329, 2330])
        rows.append((f"f{i % 3}", i, (2008, 2, rnd.choice([27, 28, 29])), (out, back, rnd.choice([-3, 0, 1, 40, 700, 5000]), rnd.choice([0, 0, 3, 90])), origin, dest, 0, 0))
    rows += rows[:20]  # repeated lines are flights of their own
    minutes = lambda clock: clock // 100 * 60 + clock % 100
    midnight = lambda date: (dt.date(*date) - dt.date(1970, 1, 1)).days * 1440
    leaves = [midnight(r[2]) + minutes(r[3][0]) + r[3][3] for r in rows]
    expected = []
    for i, (name, line, date, (out, back, late, _), _, dest, _, _) in enumerate(rows):
        start = midnight(date) + minutes(back) + (1440 if back < out else 0) + 30
        if late > 0:
            missed = sum(j != i and rows[j][4] == dest and start <= leaves[j] < start + late for j in range(len(rows)))
            expected.append((name, line, dest, late, missed))
    odd = [("odd", 1, (2008, 2, 28), (1200, 1300, 60, 0), "Z", None, 0, 0), ("odd", 2, (2008, 2, 28), (1200, 1300, 60, 0), None, "D", 0, 0),
           ("odd", 3, (2008, 2, 28), (1200, 1300, 60, None), "B", "D", 0, 0), ("odd", 4, (2008, 2, 28), (1200, 1300, 60, None), "D", "D", 0, 0)]
    expected += [("odd", 2, "D", 60, 0), ("odd", 3, "D", 60, 0), ("odd", 4, "D", 60, None)]  # nobody lands at an unknown place
    got = FL.missed_connections(spark.createDataFrame(rows + odd, FLOWN).repartition(5)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_missed_connections_shuffles_late_flights_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = shuffled_columns(FL.missed_connections(spark.createDataFrame([], FLOWN)))
        assert sum("file_name" in columns for columns in shuffles) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_sliding_ngrams_of_odd_lines(spark, n):
    """Lines without text or words, with one word, and lines that come twice."""
    texts = ["One", None, "", "two three", "...", "four", "five", "two three", "six seven eight nine ten eleven", None, "12", "a_b c"]
    rows = [("f", i, s) for i, s in enumerate(texts)] + [("g", 1, "twice over"), ("g", 1, "twice over"), ("g", None, "first"), (None, 5, "zero")]
    words = " ".join(["zero", *(s.lower() for s in texts if s and s != "..."), "first", "twice over twice over"]).split()
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = T.sliding_ngrams(df.repartition(3), n).orderBy("pos")
    assert got.dtypes == [("pos", "bigint"), ("ngram", "string")]
    assert [tuple(r) for r in got.collect()] == [(p + 1, " ".join(words[p:p + n])) for p in range(len(words) - n + 1)]
    assert T.sliding_ngrams(lines_df(spark, ["", "a"]), 2).count() == T.sliding_ngrams(lines_df(spark, []), n).count() == 0


def test_sliding_ngrams_shuffle_no_whole_lines_after_the_sort(spark):
    shuffles = shuffled_columns(T.sliding_ngrams(lines_df(spark, ["a b c", "d"]), 2))
    assert shuffles and not [columns for columns in shuffles if "array" in columns.values()]
