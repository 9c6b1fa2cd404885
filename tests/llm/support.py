"""Small synthetic test corpora and a pure Python reference implementation of word tokenisation."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SYLLABLES = {
    "aa": "ka ro mi tu na se lo".split(),
    "bb": "sch pf ün ach tz ei ber".split(),
    "cc": "да ни ко ре ст ов ль".split(),
}


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def write_table(folder, name, **columns):
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def write_documents_table(folder, texts, **columns):
    """Write a ``documents`` table with sequential ids starting at 0."""
    doc_ids = pa.array(range(len(texts)), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return write_table(folder, "documents", doc_id=doc_ids, **string_columns)
