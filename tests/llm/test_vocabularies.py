"""Byte-level encoding, token alignment and spelling variants, on small rows made up for the tests."""

from __future__ import annotations

import collections
import functools
import hashlib
import os
import random

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from marketframes.llm import packing, prefix_bpe, spelling_variants, token_alignment
from marketframes.llm.word_bpe import byte_letters

ALPHABETS = ["ab", "etaoin shrdlu", "'sdtvelm re", "0123456789 ", "éèüßñ a", "日本語 한국", "\n\t \x1c\x85　a", "!?.,#* ", "🙂👍🏽 a"]
ODD = [None, "", " ", " \n\t", "one", "<|endoftext|> <s> <0x41> ▁", "x" * 300, "don't  DON'T 12 İ"]


def scraps(count: int, size: int, seed: int = 1) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choices("".join(dice.sample(ALPHABETS, 2)), k=dice.randint(1, size))) for _ in range(count)]


@functools.cache
def library_encoding(split: str = prefix_bpe.SPLIT.pattern) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=split, mergeable_ranks=prefix_bpe.prefix_encoder().ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = [*ODD, *scraps(300, 80), "a" * 70_000 + " " * 70_000 + "b", "word " * 250_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = df.select("doc_id", prefix_bpe.encode_bytes()("text").alias("ids"),
                     prefix_bpe.recode_bytes()("text").alias("coded")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library_encoding().encode_ordinary(text)
        assert bytes(row.coded.decoded).decode() == text
        assert bytes(row.coded.ids) == b"".join(i.to_bytes(4, "little") for i in row.ids)
    back = df.select("text", prefix_bpe.decode_bytes()(prefix_bpe.encode_bytes()("text")).alias("back"))
    assert all(bytes(r.back).decode() == (r.text or "") for r in back.collect())


def test_appended_and_edited_bytes_equal_a_fresh_encoding():
    whole, encoder, dice = library_encoding("(?s:.+)"), prefix_bpe.prefix_encoder(), random.Random(2)
    for text in scraps(150, 300, seed=3):
        data = text.encode()
        growing = prefix_bpe.GrowingText(encoder)
        for start in range(0, len(data), 7):
            growing.append(data[start:start + 7])
        assert list(growing.ids()) == list(prefix_bpe.GrowingText(encoder, data).ids())
        start = dice.randint(0, len(data))
        stop, new = dice.randint(start, min(start + 5, len(data))), dice.choice(["", "x", "the ", "日"]).encode()
        growing.replace(start, stop, new)
        data = data[:start] + new + data[stop:]
        assert growing.data == data and growing.last == prefix_bpe.GrowingText(encoder, data).last
    text = "the cat sat on the mat and ate the rat " * 50
    growing = prefix_bpe.GrowingText(encoder, text.encode())
    assert growing.replace(900, 903, b"dog") < 100
    assert list(growing.ids()) == whole.encode_ordinary(text[:900] + "dog" + text[903:])


def plain_alignment(text: str | None):
    """Groups and links by testing every pair of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {letter: byte for byte, letter in byte_letters().items()}
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return None

    def spans(tokens):
        end = 0
        for number, data in tokens:
            yield number, end, (end := end + len(data))
    a, b = list(spans(a)), list(spans(b))
    links = [(x, y) for x, low, high in a for y, start, stop in b if low < stop and start < high]
    cuts, start, groups = sorted({x[2] for x in a} & {x[2] for x in b}), 0, []
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, low, high in own if start <= low and high <= cut) for own in (a, b)))
        start = cut
    return len(a), len(b), groups, links


def test_alignment_equals_all_pairs(spark):
    texts = [*ODD, *scraps(60, 60, seed=4), "the cat", "the cat", "the hat"]
    df = spark.createDataFrame([(i % 50, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, row string")
    plain = [plain_alignment(text) if text else None for text in texts]
    docs_with = collections.Counter(pair for own in plain if own for pair in set(own[3]))
    top = collections.defaultdict(int)
    for (a, _), count in docs_with.items():
        top[a] = max(top[a], count)
    expected = []
    for i, own in enumerate(plain):
        if own is None:
            expected.append((i % 50, "x", 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = own
        expected.append((i % 50, "x", n_a, n_b, len(groups), len(links), sum(docs_with[x] == top[x[0]] for x in links),
                         sum(map(docs_with.__getitem__, links)), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    got = token_alignment.align_documents(df, df["text"], ["doc_id", "row"])
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert token_alignment.align_documents(df.limit(0), df["text"], ["doc_id"]).count() == 0


def test_links_of_rare_pairs_are_weighed_alike(spark, monkeypatch):
    df = spark.createDataFrame([(i, text) for i, text in enumerate(scraps(40, 60, seed=5))], "doc_id int, text string")
    whole = sorted(token_alignment.align_documents(df, df["text"], ["doc_id"]).collect())
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 10)
    assert sorted(token_alignment.align_documents(df, df["text"], ["doc_id"]).collect()) == whole


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_packing_encodes_two_million_blanks(gap):
    text = "a<|endoftext|>" + gap * 2_000_000 + "b"
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = packing.byte_pair_ids(text, os.environ["TOKENIZER_DIR"], special=True)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    dice, counts = random.Random(6), {"letter": 625, "lettre": 7, "leter": 125, "leteer": 25, "lette": 5, "öletter": 1, "": 3}
    for _ in range(400):
        counts["".join(dice.choices("abcé", k=dice.randint(3, 7)))] = dice.choice([1, 2, 5, 10, 50, 300])
    near = {a: sorted((b for b in counts if one_letter_apart(a, b)), key=lambda b: (-counts[b], b)) for a in counts}
    form = {a: b[0] if b and counts[b[0]] >= 5 * counts[a] else None for a, b in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = spelling_variants.group_variants(words).collect()
    assert sorted(map(tuple, got)) == sorted((a, form[a], root(a), n, len(near[a]), counts.get(form[a])) for a, n in counts.items())


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 !", "Straße STRASSE straße", "straße-straße", "ÉCLAIR éclair éclair éclair éclair éclair"]
    df = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    found = spelling_variants.variants_in_texts(df, df["text"], least_count=1).select("word", "n").collect()
    assert {r.word: r.n for r in found} == {"straße": 4, "strasse": 1, "Éclair": 1, "éclair": 5}
    assert spelling_variants.variants_in_texts(df.where(F.lit(False)), df["text"]).count() == 0
