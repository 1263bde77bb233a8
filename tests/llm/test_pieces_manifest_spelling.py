"""Piece encoding, manifests and spelling variants on small tables made up for the tests."""

import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tumbletally.llm import spelling
from tumbletally.llm.manifest import fold, leaf_digest, merkle_manifest, proof_digest
from tumbletally.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, piece_spans, read_model

DOCS = "doc_id long, source string, lang string, n_chars long, text string, ids string, tree string, word string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], DOCS)


# --- pieces


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


TEXTS = [None, "", " ", "Hello  world", " lead and trail ", "日本語 𝄞 é é\n\ttab", "a▁b", "x" * 3000, "wort " * 5000,
         "Hello  world", "\x00\x01", "ＡＢ①"]


def test_pieces_equal_the_library_and_tile_the_text(spark, model):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    table = documents(spark, [(i if i else None, None, None, None, t) for i, t in enumerate(TEXTS)])
    encoded = encode_pieces(table, model)
    got = {r["doc_id"] or 0: r for r in encoded.select("*", decode_pieces("ids", model).alias("text")).collect()}
    spans = {}
    for r in piece_spans(encoded).collect():
        spans.setdefault(r["doc_id"] or 0, []).append((r["position"], r["id"], r["start"], r["end"]))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert (list(got[i]["ids"]), got[i]["text"]) == (ids, library.decode(ids) if ids else "")
        mine = sorted(spans.get(i, []))
        assert [p for _, p, _, _ in mine] == ids
        raw = (text or "").encode()
        assert b"".join(raw[a:b] for _, _, a, b in mine) == raw
    assert encode_pieces(table.limit(0), model).count() == 0


@pytest.mark.parametrize("strip", [True, False])
def test_character_map_replaces_the_longest_prefix(model, strip):
    """Random strings under another map, with and without removal of extra spaces."""
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

    other = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(
        other).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = strip
    mapped = proto.SerializeToString()
    encoder, library, rng = PieceEncoder(mapped), SentencePieceProcessor(model_proto=mapped), random.Random(1)
    texts = ["".join(rng.choices("  aAéＡＢ①ﬁ½ 　\t\n한한日𝄞が\x01", k=rng.randrange(15)))
             for _ in range(2000)]
    for text, (ids, starts) in zip(texts, encoder.encode(texts)):
        wanted = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in wanted]
        assert len(starts) == len(ids) and (starts[1:] >= starts[:-1]).all()
    (ids, starts), = encoder.encode(["①Ａ x"])  # three bytes each for the first two characters, after the space put first
    assert library.decode(ids.tolist()) == "1A x" and starts.tolist() == [0, 0, 3, 6]


# --- manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over digests, and each one's partners from the leaf up."""
    members, partners = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                for leaf in members[a]:
                    partners[leaf].append(nodes[b])
        members = [sum(members[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], partners


def plain_manifest(rows):
    leaf = {r[0]: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r]) for r in rows}
    languages = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    ids = [sorted(r[0] for r in rows if r[2] == lang) for lang in languages]
    trees = [plain_tree([leaf[i] for i in some]) for some in ids]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    return {i: (leaf[i], subroot, root, digest(*own, *top))
            for some, (subroot, partners), top in zip(ids, trees, tops) for i, own in zip(some, partners)}


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    """Dense and scattered ids, negative ones too, languages of one document, and blocks of eight leaves."""
    monkeypatch.setattr("tumbletally.llm.manifest.LEVELS", 3)
    rng = random.Random(2)
    rows = [(i * 3 - 90 if i % 2 else rng.choice([1, -1]) * rng.getrandbits(62), None if i % 5 else "sü",
             "one" if i == 7 else rng.choice(["a", "b", "Ö", None]), None if i % 9 == 0 else i, "long " * 9000 if i == 5 else "t" * (i % 4))
            for i in range(300)]
    changed = F.col("n_chars") + F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0)
    made = merkle_manifest(documents(spark, rows), now=leaf_digest(n_chars=changed)).select(
        "*", proof_digest().alias("proof"), fold("leaf").alias("folded"), fold("now").alias("now_folded")).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in made} == plain_manifest(rows)
    intact = {r[0] for r in rows if r[3] is None or r[0] % 3}
    for r in made:
        assert r["folded"] == r["root"] and (r["now_folded"] == r["root"]) == (r["doc_id"] in intact)


def test_manifest_of_odd_tables(spark):
    rows = [(1, None, "en", 1, "a"), (1, None, "en", 1, "a"), (1, None, "en", 1, "other"), (None, None, None, None, None), (2, "", "en", 0, "")]
    made = merkle_manifest(documents(spark, rows)).withColumn("folds", fold("leaf") == F.col("root")).collect()
    assert len(made) == 5 and len({r["root"] for r in made}) == 1
    same = [r["folds"] for r in made if r["doc_id"] == 1]
    assert True in same and False in same  # one id names one document
    assert all(r["folds"] for r in made if r["doc_id"] != 1)
    single = merkle_manifest(documents(spark, rows[:1])).collect()[0]
    assert single["leaf"] == single["subroot"] == single["root"] and not single["path"]
    assert merkle_manifest(documents(spark, rows).limit(0)).count() == 0


# --- spelling


def plain_forms(counts, ratio=10):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(f, key=lambda v: (-counts[v], v)) for w, f in found.items() if f}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def last(w):
        return last(form[w]) if w in form else w

    return {w: (form.get(w), last(w), n, len(found[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("tile", [3, 1024])
def test_spelling_forms_equal_brute_force(spark, monkeypatch, tile):
    """Random words of a small alphabet, chains of forms, ties, and a key shared by more words than a tile holds."""
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([2, 3, 30, 400]) for _ in range(350)}
    counts |= {"language": 50_000, "langage": 4_000, "langag": 300, "lngag": 20, "lnga": 2, "\U0001d11ex": 7, "x": 100}
    counts |= {"prefix" + c: 2 for c in "abcdefghijklmnopqrstuvwxyz"}
    words = spark.createDataFrame([*counts.items(), (None, 5), ("", 9)], "word string, n long")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_forms(words).collect()}
    assert got == plain_forms(counts)
    assert got["lnga"][1] == "language"


def test_words_are_counted_in_whole_texts(spark):
    rows = [(1, None, None, None, "Größe größe GRÖSSE don't"), (2, None, None, None, None), (3, None, None, None, ""),
            (3, None, None, None, "tail " * 40_000), (None, None, None, None, "Tail")]
    got = {r["word"]: r["n"] for r in spelling.count_words(documents(spark, rows), 4).collect()}
    assert got == {"größe": 2, "grÖsse": 1, "tail": 40_001}
    assert spelling.spelling_variants(documents(spark, rows).limit(0)).count() == 0
