"""Small synthetic corpora for tests."""

import os
import random
import re

from tokenizers import Tokenizer

from logflow.llm.encoding import DEFAULT_TOKENIZER

# Covers null, empty, blank, unusual whitespace, mixed scripts, a special token and a long document.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "  Two  words \n\n\tÉTÉ  it's\r\n1,5 \u0085 x\x0by  ",
    "日本語 の 文 🙂🙂 naïve café 　 end\x00zero",
    "before <|endoftext|> after",
    "long text, " * 30_000,
]


def documents(spark, texts, ids=None, partitions=3):
    """Create a DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.coalesce(partitions)


def add_conflicting_columns(docs, *names):
    """Add columns whose names may collide with an operator's internal columns."""
    return docs.selectExpr("*", *(f"'clutter' AS `{name}`" for name in names))


def generate_text(
    rng: random.Random, num_words: int, syllables=("ka", "lo", "mi", "tu", "ren", "sa")
):
    """Generate random text from words of one to four syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_ascii_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Split text into words, lowercasing only the ASCII letters A-Z."""
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def load_default_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def count_shuffles(df):
    """Count the shuffle exchanges in a DataFrame's physical plan."""
    return len(
        re.findall(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )
