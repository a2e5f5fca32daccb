"""A small synthetic dataset for training the PII tagger until annotated texts are available.

All names, numbers, addresses and secrets in it are randomly generated.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.personal_data import SPANS_SCHEMA, Span

# Context keywords and value templates for each PII kind. In a template, # is a digit, {W} a capitalised word,
# {w} a lowercase word, {M} a month, {G} a given name, {x} a hex string and {k} an alphanumeric string.
# `CONTEXTUAL_TEMPLATES` need a preceding phrase from `CONTEXT_KEYWORDS`; `STANDALONE_TEMPLATES` need no context.
CONTEXT_KEYWORDS = {
    "account": (
        "card number",
        "account number",
        "IBAN",
        "Kontonummer",
        "bank account",
        "numéro de compte",
        "cuenta",
    ),
    "address": (
        "lives at",
        "my address is",
        "ship to",
        "Adresse:",
        "Address:",
        "dirección:",
    ),
    "birthdate": (
        "born on",
        "was born",
        "date of birth:",
        "DOB",
        "geboren am",
        "né le",
        "née le",
        "nacido el",
    ),
    "identifier": (
        "SSN",
        "social security number",
        "passport number",
        "passport",
        "tax ID",
        "Ausweisnummer",
        "DNI",
    ),
    "name": (
        "my name is",
        "Mr.",
        "Mrs.",
        "Ms.",
        "Mr",
        "Dr.",
        "Dear",
        "Name:",
        "Herr",
        "Frau",
        "Madame",
        "Señor",
    ),
    "secret": (
        "token =",
        "api_key =",
        "API key:",
        "secret =",
        "password:",
        "password =",
        "Bearer",
        "access token",
    ),
    "telephone": (
        "call me on",
        "call",
        "phone",
        "Phone:",
        "Tel.",
        "mobile",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
}
STANDALONE_TEMPLATES = {
    "account": ("DE####################",),
    "address": (
        "## {W} Street",
        "### {W} Avenue",
        "#### {W} Road",
        "# {W} Lane",
        "## rue {W}",
        "Calle {W} ##",
    ),
    "identifier": ("###-##-####",),
    "mailbox": (
        "{w}[at]{w}[dot]com",
        "{w}(at){w}.org",
        "{w}.{w}[at]{w}.net",
        "{w}(at){w}(dot)org",
    ),
    "name": ("{G} {W}", "{G} {W}", "{G} {W}", "{G} {W}-{W}"),
    "secret": ("sk-{k}", "ghp_{k}"),
    "telephone": ("(###) ###-####", "###-###-####", "###.###.####"),
}
CONTEXTUAL_TEMPLATES = {
    "account": (
        "#### #### #### ####",
        "###############",
        "##########",
        "GB## #### #### #### ##",
    ),
    "address": ("## {W} Street, {W}", "{W} ##, ##### {W}"),
    "birthdate": (
        "1# {M} 19##",
        "# {M} 19##",
        "{M} 2#, 19##",
        "1#.0#.19##",
        "19##-0#-2#",
        "0#/1#/19##",
    ),
    "identifier": ("#########", "X########", "########Z"),
    "name": ("{W}", "{W} {W}", "{W} {W}", "{W} {W}-{W}"),
    "secret": ("{x}", "{x}", "{x}", "{k}"),
    "telephone": (
        "0### #######",
        "###-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "##########",
    ),
}

# These phrases indicate a name only when followed by two capitalised words. A single word is ambiguous.
NAME_CONTEXT_PHRASES = (
    "please contact",
    "contact",
    "Patient:",
    "signed by",
    "written by",
    "Author:",
    "Attn:",
    "From:",
    "To:",
    "Customer:",
    "Sincerely,",
    "regards,",
    "thanks to",
    "interview with",
    "on behalf of",
    "assigned to",
    "reviewed by",
    "Employee:",
)

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Diego Elena Elizabeth
    Emily Emma Eric François George Hannah Hans Helen Isabel Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucas Lucía Luis Manuel Margaret Maria Marie Martin
    Mary Matthew Michael Michel Miguel Monika Nancy Nicolas Olivia Patricia Paul Pedro Peter Pierre Richard Robert
    Sabine Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()

# Hard negatives: values that only resemble PII, or that are handled by the regex patterns instead.
HARD_NEGATIVE_TEMPLATES = (
    "19##",
    "20##-0#-1#",
    "1# {M} 20##",
    "{M} 2#, 20##",
    "0#/1#/20##",
    "version #.#.#",
    "#.#",
    "#",
    "##",
    "###",
    "##.##",
    "##########",
    "################",
    "#########",
    "#### ####",
    "##-##",
    "####-####",
    "## ## ## ## ## ## ##",
    "order number ######",
    "page ###",
    "ISBN ###-#-##-######-#",
    "GNU",
    "CC BY-NC #.#",
    "###.##.###.#",
    "##.#.##.##",
    "###.###.###.###",
    "+1 (###) ###-####",
    "{w}.##@{w}.com",
    "https://{w}.org/{w}/##",
    "commit {x}",
    "sha256: {x}",
    "checksum {x}",
    'revision = "{x}"',
    "{x}",
    "{x}",
    "{k}",
    "token = {w}",
    'name = "{w}"',
    "#a#f##c#e##b#d",
    "{W}#{W}##{w}#{W}#",
    "{w}_{w}({w})",
    "{w}/{W}.{w}",
    "{W} {W}",
    "{W}-{W}",
    "the {W} {W}, {W} #.#",
    "{W} {W} {W}",
    "{W} " * 6,
    "{W} " * 40,
    "{W}, " * 30,
    "{W}. " * 10,
)
COMMON_WORDS = (
    "the of and to in is on at a it was for with my me number name by from this that "
    "der die das und am von mit le la les de et du un el en los que y por"
).split()
MONTHS = "January February March April May June July August September October November December".split()
SYLLABLES = "an ber ca del er fin gor ha in jo ka lé mar no or pe ri sch ta ü ven wil ña th".split()
PUNCTUATION = (".", ".", ".", ",", ",", ":", "!", "?", " |", "***", "...", ")")
SEPARATORS = (", ", ", ", "; ", " ", " / ")


def generate_pii_examples(
    spark: SparkSession, examples: int = 7000, seed: int = 0
) -> DataFrame:
    """Generate lines of filler `text`, about half of which contain a PII value or list of values labelled in `spans`."""
    rng = random.Random(seed)
    rows = [dict(zip(("text", "spans"), _example(rng))) for _ in range(examples)]
    schema = StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return str(rng.randint(1, 9))
        if alphabet := {
            "{x}": string.hexdigits[:16],
            "{k}": string.ascii_letters + string.digits,
        }.get(match[0]):
            return "".join(rng.choices(alphabet, k=rng.choice((24, 32, 40, 40, 64))))
        if match[0] == "{G}":
            return rng.choice(GIVEN_NAMES)
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return {"{M}": rng.choice(MONTHS), "{W}": word.capitalize(), "{w}": word}[
            match[0]
        ]

    return re.sub(r"#|\{[GMWwxk]\}", fill_placeholder, template)


def _generate_filler(rng: random.Random, opens_sentence: bool) -> str:
    words = []
    for _ in range(rng.randint(0, 5)):
        word = (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.45
            else _fill_template("{w}", rng)
        )
        punctuation = rng.choice(PUNCTUATION) if rng.random() < 0.25 else ""
        words.append(
            (word.capitalize() if opens_sentence or rng.random() < 0.1 else word)
            + punctuation
        )
        opens_sentence = punctuation in (".", "!", "?")
    return " ".join(words)


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    prefix = _generate_filler(rng, opens_sentence=True)
    draw = rng.random()
    if draw < 0.28:
        kind = rng.choice([*CONTEXT_KEYWORDS, "name", "name", "secret"])
        prefix += " " + rng.choice(CONTEXT_KEYWORDS[kind])
        template = rng.choice(
            CONTEXTUAL_TEMPLATES[kind] + STANDALONE_TEMPLATES.get(kind, ())
        )
    elif draw < 0.35:
        kind = "name"
        template = "{W} {W}"
        prefix = f"{prefix} {rng.choice(NAME_CONTEXT_PHRASES)}"
    elif draw < 0.6:
        kind = rng.choice([*STANDALONE_TEMPLATES, *["name"] * 9])
        template = rng.choice(STANDALONE_TEMPLATES[kind])
    elif draw < 0.67:
        kind = None
        template = (
            rng.choice(rng.choice([*CONTEXT_KEYWORDS.values(), NAME_CONTEXT_PHRASES]))
            + " {w}"
        )
    elif draw < 0.72:
        # Negative example: a partial context phrase does not indicate PII, especially at the end of a sentence.
        last_word = rng.choice(("is", "by", "to", "of", "with", "from", "at", "on"))
        kind = None
        template = last_word + rng.choice(
            (". {W}", ". {W}. {W}", " {W}", " {W} {W}", ". {W} {W}")
        )
    elif draw < 0.74:
        kind = None
        template = " ".join(
            [rng.choice(COMMON_WORDS).capitalize()] * rng.randint(2, 20)
        )
    else:
        kind = None
        template = rng.choice(HARD_NEGATIVE_TEMPLATES)
    is_list = template in STANDALONE_TEMPLATES.get(kind, ()) and rng.random() < 0.25
    quote = rng.choice(("", '"', "'")) if kind == "secret" else ""
    text, spans = f"{prefix} {quote}".lstrip(), []
    for separator in [
        "",
        *[rng.choice(SEPARATORS)] * (rng.randint(1, 5) if is_list else 0),
    ]:
        start = len(text + separator)
        text += separator + _fill_template(template, rng)
        spans.append(Span(kind, start, len(text)))
    punctuation = rng.choice(("", "", ".", ","))
    return (
        f"{text}{quote}{punctuation} {_generate_filler(rng, opens_sentence=punctuation == '.')}",
        spans if kind else [],
    )
