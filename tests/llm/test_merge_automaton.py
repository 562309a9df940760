"""BPE by merge gadgets against merging step by step, and against the tokenizer file's own library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from riskloom.llm.merge_automaton import TOKENIZER_FILE, Automaton, document_word_tokens, encode_words


def merge_by_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """BPE as it is defined: each merge in turn, from left to right."""
    parts = list(word)
    for pair in merges:
        at = 0
        while at < len(parts) - 1:
            if (parts[at], parts[at + 1]) == pair:
                parts[at : at + 2] = ["".join(pair)]
            at += 1
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_accepted_path_is_what_the_merges_make(seed):
    rng = random.Random(seed)
    labels, merges = list("abc"), []
    while len(merges) < 25:
        pair = (rng.choice(labels), rng.choice(labels))
        if "".join(pair) not in labels and len("".join(pair)) < 9:
            labels.append("".join(pair))
            merges.append(pair)
    automaton = Automaton(list("abc"), merges)
    for _ in range(300):
        word = "".join(rng.choices("abc", weights=[3, 2, 1], k=rng.randrange(1, 20)))
        path = [automaton.labels[k] for k in reversed(automaton.encode(["abc".index(c) for c in word]))]
        assert path == merge_by_merge(word, merges)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def odd_texts() -> list[str | None]:
    """Made-up texts with everything that a splitter or normaliser may treat in its own way."""
    rng = random.Random(5)
    pool = ["lala", "aaaa", "ing", "İ", "ΣΑΣ", "<|endoftext|>", "<|start", " ", "\n", "é", "ß", "中文", "12", "'s", "''S",
            "՘", "\U0003fc3b", "!!", "?!", "\x1c", "\x85", "👩‍👧", "\x00"]
    mixed = ["".join(rng.choice(pool) if rng.random() < 0.4 else rng.choice("aeinrst ") for _ in range(30)) for _ in range(400)]
    return [None, "", " ", "a", "acgt" * 5000, *mixed, mixed[0]]


def test_ids_and_text_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_file)
    texts = odd_texts()
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    found = encode_words(docs, tokenizer_file).orderBy("doc_id").collect()
    wanted = own.encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert [row["ids"] for row in found] == [one.ids for one in wanted]
    assert [row["decoded"] for row in found] == [own.decode(one.ids, skip_special_tokens=False) for one in wanted]
    assert encode_words(docs.limit(0), tokenizer_file).count() == 0


def test_document_digests(spark, tmp_path, tokenizer_file):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_file)
    texts = {1: "The cat's mat, 42!", 2: None, 3: "Ünder <|endoftext|> way"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in document_word_tokens(spark, str(tmp_path)).collect()}
    for doc_id, text in texts.items():
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id]["n_tokens"] == len(ids)
        assert found[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id]["decoded_sha256"] == hashlib.sha256(own.decode(ids, skip_special_tokens=False).encode()).hexdigest()
