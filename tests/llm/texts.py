"""Small invented texts for the tests, and plain versions of what the operators compute."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(n, seed=0, longest=60, words=300):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(words)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, longest))) for _ in range(n)]


def odd_texts():
    """Nulls, empty and white-space texts, repeats, one long word, one very long text."""
    return [None, "", " \t\n", "one", "One", "o ne", "one", "x" * 5000, "é" * 40 + "\n\n" + "b" * 7,
            "again and " * 3000, "a  b", " a b ", "a <|endoftext|> b"]


def documents(spark, texts, extra=False):
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    if extra:
        for name in ("row", "id", "size", "digest", "part", "block", "class", "tree", "pass", "cluster", "learn", "a", "node"):
            df = df.selectExpr("*", f"'{name}' as `{name}`")
    return df


def words(text):
    return WORD.findall((text or "").translate(LOWER))
