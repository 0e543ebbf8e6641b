"""Tokenizing, token alignment and ranked search compared with the libraries and plain Python."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionlab.llm import bpe, token_alignment
from mentionlab.llm.search import search

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES, WORDS = (os.path.join(FOLDER, x) for x in (
    token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER, bpe.TOKENIZER))
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(WORDS)


def test_joined_pieces_equal_whole_texts(word_tokenizer):
    """Made-up texts of parts that tokenizers treat in special ways, cut anywhere."""
    parts = ["a", "the", "ing", "'s", "'re", "'", "<|endoftext|>", "<|startoftext|>", "<|", " ", "  ", "\n", "é", "́",
             "̣", "漢字", "😀", "xxxxxxxxx", "23", "!!", "İ", "Σ", "=", "̸", "ᄀ", "ᅡ", "\x1c", "\x85", ". "]
    with open(WORDS, encoding="utf-8") as file:
        definition = file.read()

    def encode(text):
        return bpe.encode_texts([text], definition)[0]

    pick = random.Random(7)
    for _ in range(1500):
        some = pick.sample(parts, pick.randint(1, 8))
        text = "".join(pick.choices(some, k=pick.randint(1, 200)))
        cut = [(x, encode(x)) for x in bpe.cut_text(text, pick.choice([20, 50, 90]))]
        whole = word_tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.join_all(cut, encode, pick.choice([16, 64]))[1].tolist() == whole == encode(text).tolist(), text


def test_tokenize_equals_library(word_tokenizer, odd_docs, no_docs):
    wanted = Counter()
    for row in odd_docs.collect():
        ids = word_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        wanted[row["doc_id"], tuple(ids), word_tokenizer.decode(ids, skip_special_tokens=False)] += 1
    for long_chars in (40, bpe.LONG_CHARS):
        found = bpe.tokenize(odd_docs, WORDS, long_chars).collect()
        assert Counter((r["doc_id"], tuple(r["token_ids"]), r["decoded"]) for r in found) == wanted
    assert bpe.tokenize(no_docs, WORDS).count() == 0


def groups_by_hand(text, bytewise, piecewise):
    """Lists of A and B ids between the bytes where tokens of both end."""
    letters = token_alignment._byte_letters()
    sides = []
    for ids, values in (
            (x := bytewise.encode(" " + text, add_special_tokens=False).ids,
             [bytes(letters[c] for c in bytewise.id_to_token(k)) for k in x]),
            (x := piecewise.encode(text),
             [bytes([int(piecewise.id_to_piece(k)[3:5], 16)]) if piecewise.is_byte(k)
              else piecewise.id_to_piece(k).replace("▁", " ").encode() for k in x])):
        if not text or b"".join(values) != (" " + text).encode():
            return []
        sides.append(list(zip(np.cumsum([len(v) for v in values]).tolist(), ids)))
    cuts = [0, *sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})]
    return [tuple([k for e, k in side if i < e <= j] for side in sides) for i, j in zip(cuts[:-1], cuts[1:])]


@pytest.mark.parametrize("most_broadcast", [20, token_alignment.MOST_BROADCAST])
def test_alignment_equals_brute_force(spark, no_docs, most_broadcast):
    bytewise, piecewise = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    bytewise.encode_special_tokens = True
    texts = [None, "", " ", "a", "The cat sat.  On\n\n the mat", "The cat <|endoftext|> sat", "x▁y", "漢字かな交じり文 😀😀", "x" * 3000,
             "naïve café\t1234567", "\x00 ok", "The cat sat. On the mat", "The cat sat. On the mat", "===== " * 50]
    per_text = [groups_by_hand(x or "", bytewise, piecewise) for x in texts]
    held = Counter(pair for groups in per_text for pair in {(i, j) for a, b in groups for i in a for j in b})
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    wanted = Counter()
    for k, groups in enumerate(per_text):
        links = [(i, j) for a, b in groups for i in a for j in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        wanted[k // 2, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), text, len(links),
               sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links)] += 1
    # Ids repeat, and one column has the name of a result.
    docs = spark.createDataFrame([(k // 2, x, 1) for k, x in enumerate(texts)], "doc_id bigint, text string, pairs int")
    aligned = token_alignment.align(docs, BYTES, PIECES)
    found = token_alignment.with_link_counts(aligned, piecewise.vocab_size(), most_broadcast)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")
    assert Counter(tuple(r) for r in found.select(*columns).collect()) == wanted
    assert token_alignment.with_link_counts(token_alignment.align(no_docs, BYTES, PIECES), 9).count() == 0


def ranked_by_hand(docs, queries, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(doc_id, Counter(found)) for doc_id, text in docs if (found := terms(text))]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(x for _, c in held for x in c)
    weight = {x: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for x, n in df.items()}
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, c in held:
            length = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(weight[x] * (10**9 * c[x] // (1000 * c[x] + 12 * length)) for x in terms(text) if x in c)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        rows += [(item, rank + 1, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k])]
    return rows


def test_search_equals_brute_force(spark, odd_docs, no_docs):
    pick = random.Random(11)
    words = [f"w{n}" for n in range(300)]
    rare_last = [1 / (n + 1) for n in range(300)]
    rows = [(n, " ".join(pick.choices(words, rare_last, k=pick.randrange(0, 80)))) for n in range(3000)]
    rows += [(3000 + n, rows[5][1]) for n in range(50)]  # equal scores
    queries = [(n, " ".join(pick.choices(words, rare_last, k=12))) for n in range(30)]
    queries += [(40, None), (41, ""), (42, "W0 w0, W1-w2?"), (43, "nowhere"), (None, "w3 w299")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    for at_once in (8, 1000):
        found = [tuple(r) for r in search(docs, asked, 20, at_once).collect()]
        assert sorted(found, key=str) == sorted(ranked_by_hand(rows, queries, 20), key=str)
    asked = spark.createDataFrame([(1, "shared1 one words Één"), (2, "xxx w5")], "item_id bigint, text string")
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    found = [tuple(r) for r in search(odd_docs, asked.withColumn("score", F.lit(0)), 5).collect()]
    assert sorted(found, key=str) == sorted(ranked_by_hand(rows, [(1, "shared1 one words Één"), (2, "xxx w5")], 5), key=str)
    assert search(no_docs, asked).count() == 0 == search(odd_docs, asked.limit(0)).count()
