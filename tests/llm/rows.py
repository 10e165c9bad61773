"""Small document tables, made up for the tests."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "document_key string, toxicity double, repeats int, kept boolean, token_ids string")


def prose(seed: int, n_words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnoprstu", k=draw.randint(2, 9))) for _ in range(n_words)]


def odd_documents(spark):
    """Nulls in any column, empty and long texts, copies, repeated rows and clashing column names."""
    long, near = prose(1, 30_000), prose(2, 200)
    edited = [*near[:100], "edited", *near[101:]]
    texts = [None, "", "", " ", "one", "one", "One", "two words", " ".join(long), " ".join(long),
             " ".join(near), " ".join(edited), " ".join(near), "日本語 テキスト", "a\x00b \t\n c"]
    rows = [(i, t, "en", f"src{i % 3}" if i % 4 else None, None) for i, t in enumerate(texts)]
    rows += [rows[10], rows[10], (None, "no id", None, None, None), (None, "no id", None, None, None),
             (20, "same id", None, "src0", 7), (20, "other text", None, "src0", 7)]
    return spark.createDataFrame([(*r, "x", 1.0, 1, True, "y") for r in rows], SCHEMA)
