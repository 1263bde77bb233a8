"""Small texts through the operators that score, scan, extract and remove. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tumbletally.llm import backoff_scores as backoff
from tumbletally.llm import page_text, repeated_text, toxicity
from tumbletally.llm.backoff_scores import backoff_scores
from tumbletally.llm.decontaminate import drop_contaminated, find_passages
from tumbletally.llm.licenses import RULES, scan_licenses
from tumbletally.llm.near_duplicates import near_duplicate_classes, probability_jaccard, signatures
from tumbletally.llm.personal_data import digest, find_personal_data, mask_personal_data
from tumbletally.llm.repeated_text import crowded_ranges, earlier_ranges, remove_repeated_text
from tumbletally.llm.suffix_order import suffix_order

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, size string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null and empty texts, a very long one and extra columns."""
    rng = random.Random(3)
    base = [words(rng, 120) for _ in range(12)]
    texts = [*base, base[0], base[0], base[1] + " tail", base[2].replace(" ", "  ", 3), None, "", "", "?!", "one two",
             base[3][:300] + words(rng, 60) + base[4][:300], words(rng, 30_000), base[5] * 3]
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        x = np.array([rng.randrange(3) for _ in range(rng.randrange(40))], dtype=np.int64)
        assert suffix_order(x).tolist() == sorted(range(len(x)), key=lambda i: x[i:].tolist())


def test_repeated_text_around_a_very_common_phrase(monkeypatch):
    """A phrase in more surroundings than are sorted at once, over several batches; every tenth ends like the one before it."""
    monkeypatch.setattr(repeated_text, "SORTED_BYTES", 2000)
    rng = random.Random(5)
    side = ["".join(rng.choices("abcdefghij", k=34)).encode() for _ in range(400)]
    content = [side[i] + b"0123456789abcdef" + side[200 + i - (i % 10 == 9)] for i in range(200)]
    heads = pd.DataFrame({"minimizer": 5, "piece": range(200), "place": 34, "owner": range(200), "content": content})
    heads = pd.concat([heads, heads[:3].assign(minimizer=6)])
    out = list(repeated_text._sorted_ranges(iter([heads[k:k + 20] for k in range(0, len(heads), 20)])))
    ranges = pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()}))
    earlier = [spans for frame in out for spans in pa.Array.from_pandas(frame["earlier"], type=ranges).to_pylist()]
    starts = [sorted(i for s in spans for i in range(s["low"], s["high"])) for spans in earlier]
    shared = [next(i for i in range(35) if content[k][i:] == content[k - 1][i:]) if k % 10 == 9 else None for k in range(200)]
    assert starts == [[] if i is None else list(range(i, 35)) for i in shared] + [[]] * 3


def test_ranges_of_a_crowded_minimizer_equal_those_of_the_sort():
    rng = random.Random(4)
    sides = ["".join(rng.choices("ab", k=34)).encode() for _ in range(12)]
    texts = [rng.choice(sides)[rng.randrange(20):] + b"0123456789abcdef" + rng.choice(sides)[:rng.randrange(20, 34)] for _ in range(300)]
    texts = [t for t in texts if len(t) >= 50]
    owners, places = np.arange(len(texts))[::-1] // 2, np.array([t.index(b"0123") for t in texts])

    def starts(ranges):
        return {(k, i) for k, low, high in ranges for i in range(low, high)}

    assert starts(crowded_ranges(owners, places, texts)) == starts(earlier_ranges(owners, texts)) != set()


def test_repeated_text_equals_brute_force(docs, empty):
    got = {r["doc_id"]: r for r in remove_repeated_text(docs).collect()}
    seen = set()
    for row in docs.orderBy("doc_id").collect():
        raw = (row["text"] or "").encode()
        strings = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        assert (bytes(got[row["doc_id"]]["kept"]), got[row["doc_id"]]["n_removed"]) == (kept, sum(gone))
    assert remove_repeated_text(empty).count() == 0


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert [got[i] for i in (12, 13, 14, 15)] == [0, 0, 1, 2]
    assert got[16] == got[17] == got[18] == 16 and got[19] == 19
    assert got[23] == 5  # a text repeated three times has the same shares of shingles
    assert len(set(got.values())) == len(got) - 7
    assert near_duplicate_classes(empty).count() == 0


def test_signatures_estimate_the_probability_jaccard():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2**63, 300).astype(np.uint64)
    a = np.sort(keys[:200]), rng.integers(1, 4, 200).astype(float)
    b = np.sort(keys[40:240]), rng.integers(1, 4, 200).astype(float)
    made = signatures([a, b], registers=4000)
    assert abs((made[0] == made[1]).mean() - probability_jaccard(a, b)) < 0.04
    assert probability_jaccard(a, a) == pytest.approx(1)


def test_benchmark_passages(spark, docs, empty):
    rng = random.Random(5)
    passage = words(rng, 30)
    edited = passage[:50] + "x" + passage[51:120] + passage[121:]
    held = spark.createDataFrame([(100, "before " + passage.upper() + " after"), (101, words(rng, 50) + edited), (102, None),
                                  (103, passage[:60])], "doc_id long, text string")
    bench = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "zq")], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_passages(held, bench).collect()}
    assert set(found) == {100, 101} and found[100]["edits"] == 0 and found[101]["edits"] == 2
    assert (found[100]["start"], found[100]["end"]) == (7, 7 + len(passage))
    assert drop_contaminated(docs, bench).count() == docs.count()
    assert find_passages(docs, bench.limit(0)).count() == find_passages(empty, bench).count() == 0


def test_passages_with_replaced_words(spark):
    """Up to a tenth of a passage may differ, however short it is. All passages are made up for the test."""
    long = "which of the seven rivers that cross the old border province carries the most water in a dry summer?"
    bench = [long, "abcdefghijklmnopqrstuvwxyz0123", "the quick brown fox", "nine tall white herons", "lone zebra"]
    held = [long.replace("seven", "eight"), long.replace("rivers", "brooks"), long.replace("old", "new").replace("most", "best"),
            "abcdefg-ijklmno-qrstuvw-yz0123", "the quick_brown fox", "nine ta-l whi-e herons", "lone_zebra",
            long.replace("province carries the most water", "kingdom had always been longest")]
    found = find_passages(spark.createDataFrame(list(enumerate(f"before {t} after" for t in held)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(bench)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4)}


def test_license_keywords_across_lines(spark):
    rows = [(1, "Under the Public\nDomain  Dedication\nand License.")]
    assert scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).first()["labels"] == "pddl"


def test_licenses(spark, empty):
    texts = ["Released under the MIT License.", "GNU  General\nPublic License, CC BY", "permit licenses", None, "Apache License, Version 2.0"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["base_labels"] for r in rows] == ["mit", "cc-by,gpl", "", "", "apache"]
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"]) for r in rows[:4]] == [
        (5, 1, 3, 3), (6, 2, 0, 4), (2, 0, None, None), (0, 0, None, None)]
    assert rows[4]["labels"] == "apache,apache-2.0" and len(RULES) > 200
    assert scan_licenses(empty).count() == 0


def test_main_text_of_unseen_layouts(spark):
    rng = random.Random(77)
    model = page_text.train()
    right = []
    for _ in range(100):
        page, labels = page_text.labelled_page(rng)
        found = model.decode([page_text.features(b) for b in page_text.blocks_of(page)])
        right += [a == b for a, b in zip(found, labels, strict=True)]
    assert np.mean(right) > 0.99
    rows = spark.createDataFrame([(1, "u", None), (2, "u", "<article><p>A &amp;\n b<br>c.</p></article><footer>x</footer>")],
                                 "page_id long, url string, html string")
    assert [r["text"] for r in page_text.extract_main_text(rows).orderBy("page_id").collect()] == ["", "A & b c."]


def test_toxicity_learns_stems_and_keeps_clean_texts(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        text = words(rng, 40) + (" grubbel" + rng.choice(["", "ig", "ung", "ten"]) + " " + words(rng, 5)) * toxic
        rows.append((i, text))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, marked.where("doc_id < 400"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, model).collect()}
    assert np.mean([got[i]["predicted"] == t for i, t in labels[400:]]) > 0.95
    assert got[600]["predicted"] == got[601]["predicted"] == 0
    assert toxicity.drop_toxic(documents, marked.limit(0)).count() == 602


def test_toxicity_learns_from_every_labelled_document(spark):
    """Each telling word, made up for the test, stands in three of 18,000 documents."""
    rows = spark.range(18_000).selectExpr(
        "id as doc_id", "int(id % 2) as toxic", "concat('one two three ', left(sha2(concat(id % 2, '-', id div 6), 256), 12)) as text")
    scored = toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")))
    assert scored.where("predicted != toxic").count() < 300


def test_toxicity_moves_each_text_once(spark, docs, capsys):
    """One exchange for the documents and one for their labels."""
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    toxicity.labelled_rows(docs, labels).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2


PERSONAL = ["write to a.b@mail.example.com_c@x.org now", "ip 10.0.0.1 or 999.1.1.1", "card 4111 1111 1111 1111.",
            "call +49 (30) 123-4567 ", None, "7" * 20_000, "@" * 5000 + "+1"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_personal_data(spark, empty):
    documents = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = {r["doc_id"]: r["d"] for r in find_personal_data(documents).select("doc_id", digest("base").alias("d")).collect()}
    emails = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(PATTERNS["email"], PERSONAL[0]))
    assert got == {0: emails, 1: "ip:3:11", 2: "card:5:24", 3: "phone:5:22", 4: "", 5: "", 6: ""}
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(documents).collect()}
    assert masked[2] == "card [CARD]." and masked[4] is None and masked[5] == PERSONAL[5]
    assert find_personal_data(empty).count() == 0


def test_terms_that_reveal_an_entity_are_found(spark):
    rng = random.Random(4)
    rows = [(i, f"{words(rng, 30)} Quintavalle {words(rng, 2)} quinta@mail.example.com {words(rng, 30)}") for i in range(6)]
    rows += [(i, words(rng, 80)) for i in range(6, 40)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        terms = [r["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "term"]
        assert terms == (["Quintavalle"] if r["doc_id"] < 6 else [])


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    """The name and the address are made up for the test."""
    rng = random.Random(4)
    rows = [(i, f"{words(rng, 30)} Quintavalle {words(rng, 2)} quinta@mail.example.com {words(rng, 60)} QUINTAVALLE.")
            for i in range(6)]
    rows += [(i, words(rng, 80)) for i in range(6, 40)]
    rows += [(40, f"{words(rng, 20)} quintavalle, Quintavalles"), (None, "Quintavalle"), (41, "quintavalle@mail.example.org")]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(masked[i].count("[TERM]") == 2 and "quintavalle" not in masked[i].lower() for i in range(6))
    assert masked[40].endswith(" [TERM], Quintavalles") and masked[None] == "[TERM]" and masked[41] == "[EMAIL]"


@pytest.mark.parametrize(("filler", "reveals"), [("a " * 40, True), (("abcdefghij" * 3 + " ") * 10, False)])
def test_the_corpus_is_measured_in_words(spark, filler, reveals):
    """Half of a name's uses give it away among 96 words or more, however long they are. Names are made up."""
    texts = [f"{filler}Quintavalle {c} q@mail.example.com" for c in "xyz"] + ["Quintavalle"] * 3
    masked = mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {"[TERM]" in r["text"] for r in masked} == {reveals}


def test_backoff_scores(spark, empty):
    rows = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "b"), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in backoff_scores(rows).collect()}
    # The start mark leads three words, two of them a; b always follows a. "b" first is seen once: 0.4 * 3 / 5.
    assert got[1]["log_score"] == pytest.approx(np.log(2 / 3))
    assert got[3]["log_score"] == pytest.approx(np.log(0.4 * 3 / 5))
    assert (got[4]["n_words"], got[4]["log_score"], got[4]["perplexity"]) == (0, 0.0, None)
    assert backoff_scores(empty).count() == 0


def test_backoff_counts_span_all_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 20_000)
    texts = {r["doc_id"]: re.findall(r"[a-z]+", r["text"] or "") for r in docs.collect()}
    pairs = Counter(p for t in texts.values() for p in zip(["", *t], t))
    leads, uses = Counter(), Counter()
    for (before, word), n in pairs.items():
        leads[before] += n
        uses[word] += n
    for r in backoff_scores(docs).collect():
        t = texts[r["doc_id"]]
        want = [pairs[p] / leads[p[0]] if pairs[p] > 1 else 0.4 * uses[p[1]] / uses.total() for p in zip(["", *t], t)]
        assert (r["n_words"], r["log_score"]) == (len(t), pytest.approx(np.log(want).sum()))


def test_backoff_asks_once_for_a_repeated_pair(spark):
    """What is moved to count the pairs depends on how many differ, not on how often they occur."""
    rows = spark.createDataFrame([(k, "a b " * 500) for k in range(40)], "doc_id long, text string")
    counts = backoff.corpus_counts(backoff.word_blocks(rows, 1), 1)
    # Three pairs, three predecessors and two words, eight bytes each.
    assert counts.selectExpr("sum(length(n))").first()[0] == 8 * (3 + 3 + 2)


def test_pieces_that_share_a_string_are_sorted(spark):
    """A brute-force search over made-up texts with common phrases in many surroundings agrees."""
    draw = random.Random(5)
    phrases = ["terms of the agreement apply ", "to whom it may concern today ", "ab" * 40, "x" * 70]
    texts = ["".join(draw.choice(phrases) + draw.choice(["red ", "blue ", "a much longer remark "]) for _ in range(12))
             for _ in range(40)]
    seen: set[str] = set()
    expected = []
    for text in texts:
        own = {text[i:i + 50] for i in range(len(text) - 49)}
        gone = {j for i in range(len(text) - 49) if text[i:i + 50] in seen for j in range(i, i + 50)}
        expected.append(len(gone))
        seen |= own
    rows = remove_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["n_removed"] for r in sorted(rows, key=lambda r: r["doc_id"])] == expected


def plain_spans(text):
    """The four kinds by plain regular expressions and checks, leftmost and without retries."""
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, check) in checks.items()
                    for m in re.finditer(pattern, text) if check(m))


def test_personal_data_equals_plain_patterns(spark):
    """Random strings made up of the characters that the patterns use, and texts full of matches."""
    rng = random.Random(9)
    parts = ["4111 1111-1111 1111", "a.b@x.org", "10.0.0.7", "+49 (30) 123-4567", *"0123456789 .@+-x(é\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)]
    texts += [" 12345" * 60_000, " joe@x.org" * 3_000, "7" * 30_000]
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["d"] for r in find_personal_data(spark.createDataFrame(rows, DOCS)).select(
        "doc_id", digest("base").alias("d")).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_secrets_are_found_by_their_names(spark):
    """The secrets are made up."""
    rows = [(1, 'x token = "f0ddae3b09ae356c"; é API_KEY: abcDEF123 and token of love, password = no', None, None, None, None, None)]
    masked = mask_personal_data(spark.createDataFrame(rows, DOCS)).first()["text"]
    assert masked == 'x [SECRET]"; é [SECRET] and token of love, password = no'
