import random
import re

from pyspark.sql import functions as F

from tabstudy.llm import privacy


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def slow_spans(text):
    text, found = text or "", []
    found += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        if 16 <= len(d) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found)


def test_patterns_match_plain_regex(spark):
    rng = random.Random(10)
    # Made-up addresses and numbers, whole and broken; the card number is a public test number.
    parts = ["a.b", "x", "@", "c-d", ".", "org", "+", "4111 1111 1111 1111", "4111-1111-1111-1111", "12", "0255", "256", " ", "-", "(", ")", "7", "%", "é", "😀", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "1" * 30000, "a" * 30000, "1.2.3.4.5.6.7.8", "a@b.c@d.e.f_x@g.h", "+1 " * 5000, "a@b.c%x@y.z", "1 2 3 4 " * 4000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r["row"]["doc_id"]: r["spans"] for r in privacy.find_personal_data(docs).collect()}
    for i, t in enumerate(texts):
        assert sorted((s["kind"], s["start"], s["end"]) for s in got[i] if s["kind"] in privacy.BASE_KINDS) == slow_spans(t), t


def test_terms_that_give_an_entity_away(spark):
    # Made-up people: "zebrafish" only ever stands near one address, "call" near all.
    texts = ["call the zebrafish keeper at ann@zoo.example today"] * 4 + [f"call user{i}@mail.example today" for i in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = privacy.find_personal_data(docs)
    got = {r["row"]["doc_id"]: r for r in found.select("row", "spans", privacy.sanitised(F.col("row.text"), F.col("spans")).alias("clean")).collect()}
    terms = {s["value"] for s in got[0]["spans"] if s["kind"] == privacy.REMOVED}
    assert terms == {"the", "zebrafish", "keeper", "at"}
    assert got[0]["clean"] == "call     <email> today"
    assert got[9]["clean"] == "call <email> today"
    for s in got[0]["spans"]:
        assert texts[0][s["start"] : s["end"]] == s["value"]


def test_common_words_near_a_repeated_entity_stay(spark):
    # Made-up people: "garden" is common in the corpus, but near addresses it stands only with one.
    texts = [f"garden {w} ann@zoo.example" for w in ("one", "two", "three", "four")] + [f"my garden number{i}" for i in range(30)] + [f"user{i}@mail.example" for i in range(9)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["row"]["doc_id"]: [s["value"] for s in r["spans"]] for r in privacy.find_personal_data(docs).collect()}
    assert sorted(got[0]) == ["ann@zoo.example", "one"]


def test_terms_are_marked_wherever_they_stand(spark):
    # Made-up people: "Zebrafish" stands far from the address, and in a text without it.
    far = "ann@zoo.example " + "so it is " * 40 + "Zebrafish"
    texts = [far, far + " too", "the zebrafish again"] + [f"so it is the again too {i % 3}" + " it" * i for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["row"]["doc_id"]: [(s["kind"], s["start"], s["value"]) for s in r["spans"]] for r in privacy.find_personal_data(docs).collect()}
    assert got[0] == [("email", 0, "ann@zoo.example"), (privacy.GENERALISED, len(far) - 9, "Zebrafish")]
    assert got[2] == [(privacy.GENERALISED, 4, "zebrafish")]
    assert not got[9]


def test_terms_of_an_entity_that_occurs_once(spark):
    # A made-up person whose address stands in one text only.
    texts = ["the zebrafish of ann@zoo.example"] + ["the end of it" + " it" * i for i in range(30)]
    found = privacy.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r["row"]["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in found.collect()}
    assert got.pop(0) == [("email", "ann@zoo.example"), (privacy.REMOVED, "zebrafish")]
    assert not any(got.values())


def test_rare_words_far_from_an_entity_stay(spark):
    # A made-up person; "osprey" stands beside the address, "walrus" far away in the same text only.
    texts = ["the osprey of ann@zoo.example" + " and so on" * 10 + " walrus"] + ["the end of it and so on" + " it" * i for i in range(30)]
    found = privacy.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r["row"]["doc_id"]: [s["value"] for s in r["spans"]] for r in found.collect()}
    assert got.pop(0) == ["ann@zoo.example", "osprey"]
    assert not any(got.values())


def test_words_of_an_address_list(spark):
    # Made-up staff lists: two texts share all addresses and, at the end, one rare word.
    staff = " ".join(f"user{i}@mail.example" for i in range(3000))
    texts = [staff + " and so on" * 10 + " walrus", "so on " + staff + " and so on" * 10 + " Walrus"] + ["and so on" + " on" * i for i in range(100)]
    found = privacy.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r["row"]["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == privacy.REMOVED] for r in found.collect()}
    assert (got.pop(0), got.pop(1)) == (["walrus"], ["Walrus"])
    assert not any(got.values())


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert privacy.find_personal_data(spark.createDataFrame([], schema)).count() == 0
    # Repeated rows with a made-up address.
    rows = [(None, "a@b.example"), (None, "a@b.example"), (1, None)]
    assert sorted(len(r["spans"]) for r in privacy.find_personal_data(spark.createDataFrame(rows, schema), keep=["doc_id"]).collect()) == [0, 1, 1]
