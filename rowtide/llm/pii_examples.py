"""A small synthetic PII dataset for training a tagger when no labelled data is available yet.

Every value is generated from random syllables and digits. Values appear, with or without a context phrase, in filler
text containing hard negatives with the same shapes and words: capitalised words, dates, versions, prices and symbols.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.span_tagger import Span

# Template placeholders: # digit, {w} word, {W} capitalised word, {b} byte value, {x} hex string, {k} alphanumeric key.
_VALUE_TEMPLATES = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}.##@{w}#.{w}.com",
        "{W}_{w}#@{w}.co.uk",
        "{w}[at]{w}[dot]com",
    ),
    "ip": ("{b}.{b}.{b}.{b}",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
        "+###########",
        "###.###.####",
    ),
    "national_id": ("###-##-####",),
    "secret": ("{x}", "{k}", "{w}_{k}"),
    "name": ("{W} {W}",),
    "address": (
        "### {W} Street",
        "## {W} Avenue",
        "#### {W} Road",
        "# {W} Lane",
        "### {W} Boulevard",
        "## {W} Street",
    ),
}
# The text surrounding a value. Kinds not listed here need no context.
_CONTEXT_TEMPLATES = {
    "email": ("{}", "{}", "{}", "email: {}", "write to {}", "<{}>"),
    "phone": ("{}", "{}", "{}", "call {}", "tel: {}", "phone {}"),
    "secret": (
        'token = "{}"',
        "api_key = '{}'",
        "password: {}",
        'secret = "{}"',
        "key: {}",
        "Bearer {}",
        "token: {}",
    ),
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "my name is {}",
        "Dear {},",
        "Name: {}",
    ),
}
_NON_PII_TEMPLATES = (
    "{W} {W}",
    "{W} {W} {W}",
    "{W} {W} {W} {W}, {W} #.#.",
    "is {W} {W}",
    "by {W} {W}",
    "version #.",
    "#.#.#",
    "v#.##.#",
    "####",
    "in ####,",
    "####-##-##",
    "##/##/####",
    "##:##:##",
    "####-####",
    "$###.##",
    "#,###,###",
    "##%",
    "###",
    "#",
    "## {w}",
    "# {W} {W}",
    "(####)",
    "(###)",
    "######",
    "########",
    "#.######",
    "## ## ## ##",
    "{w} = #",
    "{w}: {w}",
    "{w}##",
    "{w}-{w}",
    "{w}.com",
    "https://{w}.org/{w}/###",
    "@{w}",
    '"{w}"',
    "{w} | {w} | {w}",
    "the name of",
    "the street",
    "a {w} road",
    "the key",
    "a token",
    "a secret",
    "call {w}",
    "dear {w}",
    "AB-CD #.#.",
    "{w}. {W} {W},",
    "{w}: {W} {W}",
)
_COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "a",
    "in",
    "is",
    "at",
    "my",
    "for",
    "on",
    "it",
    "de",
    "la",
    "und",
)
_LONG_LINE_INTERVAL = 12
_ENDINGS = ("", "", "", "", "", "", ",", ".")
_NOISE = ("!!", "?", "...", "***", "###", "%%", ";", "&&")


def generate_labelled_examples(
    count: int = 2500, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate single-line texts, each paired with its PII spans."""
    rng = random.Random(seed)
    return [
        (
            _generate_example(rng)
            if i % _LONG_LINE_INTERVAL
            else (_generate_long_line(rng), [])
        )
        for i in range(1, count + 1)
    ]


def create_examples_df(
    spark: SparkSession, count: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate labelled examples as a DataFrame with ``text`` and ``spans`` columns."""
    examples = generate_labelled_examples(count, seed)
    rows = [
        {"text": text, "spans": [span._asdict() for span in spans]}
        for text, spans in examples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    is_noisy = rng.random() < 0.1
    is_uppercase = rng.random() < 0.06
    for _ in range(rng.randint(1, 12)):
        random_value = rng.random()
        if random_value < 0.14:
            kind = rng.choice(list(_VALUE_TEMPLATES))
            prefix, suffix = rng.choice(_CONTEXT_TEMPLATES.get(kind, ("{}",))).split(
                "{}"
            )
            value = _fill_template(rng.choice(_VALUE_TEMPLATES[kind]), rng)
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        elif random_value < 0.3:
            text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        else:
            text += _fill_template(
                rng.choice(("{w}", "{w}", "{w}", "{W}", rng.choice(_COMMON_WORDS))), rng
            )
        text += rng.choice(_ENDINGS) + (rng.choice(_NOISE) if is_noisy else "") + " "
    return (text.upper() if is_uppercase else text).rstrip(), spans


def _generate_long_line(rng: random.Random) -> str:
    """Generate a PII-free line in one style. These negatives teach the tagger not to extend a span without evidence."""
    templates = rng.choice(
        (
            ["{w}"],
            ["{W}"],
            [*_COMMON_WORDS, *["{w}"] * 30],
            [rng.choice(_NON_PII_TEMPLATES)],
        )
    )
    line = " ".join(_fill_template(rng.choice(templates), rng) for _ in range(40))
    return line.upper() if rng.random() < 0.15 else line


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 5))
        )

    generators = {
        "#": lambda: rng.choice(string.digits),
        "{w}": generate_word,
        "{W}": lambda: generate_word().title(),
        "{b}": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "{x}": lambda: rng.randbytes(rng.choice((8, 16, 20, 32))).hex(),
        "{k}": lambda: "".join(
            rng.choices(string.ascii_letters + 2 * string.digits, k=rng.randint(16, 48))
        ),
    }
    return re.sub(r"#|\{\w\}", lambda match: generators[match[0]](), template)
