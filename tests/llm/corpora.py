"""Small test corpora. All text is synthetic."""

import random
import re
from typing import NamedTuple

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row size draw lane salt block shard slot rank arc position copies target source_key document
    candidates words text_key component_id kept content point cohort ids doc_tokens queue place held_out score spans
    block_offset is_first Start a.b""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words):
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    syllables = "ba ke lo mi nu ra se ti vo zu é on".split()
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice((". ", ". ", ", ", ".\n")))
        num_words -= length
    return "".join(sentences).strip()


def apply_random_edits(text, seed, num_edits):
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\n\v\f\r "),
    Doc(4, "one", None, None),
    Doc(5, "ONE", "de", ""),
    Doc(
        6,
        "no\xa0break\u2003here\x1c ÉCOLE İ \u212a 😀 \x00 ~ a~ <|endoftext|> <|ENDOFTEXT|>",
        "fr",
        "é",
    ),
    Doc(7, generate_text(7, 60)),
    Doc(7, generate_text(7, 60)),
    Doc(7, generate_text(8, 45)),
    Doc(None, generate_text(9, 50), None),
    Doc(None, generate_text(7, 60), "en", None),
    Doc(None, None, None, None),
    Doc(-3, generate_text(10, 120_000), "en", "books"),
    Doc(2**62, "x" * 200_000, "en", "books"),
    Doc(9, "la " * 5000, "en", "Web"),
    *(
        Doc(100 + n, generate_text(100 + n, 30 + 7 * n), "en", f"site{n % 3}")
        for n in range(30)
    ),
]


def create_documents_df(spark, docs):
    return spark.createDataFrame(list(docs), SCHEMA).coalesce(3)


def add_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'kept as it is' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
