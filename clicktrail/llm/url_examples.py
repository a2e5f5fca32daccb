"""A small synthetic dataset for training the URL classifier until manually reviewed URLs are available."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.counting import create_literal_df

# Per blocked category: strong keywords, which are enough on their own, and weak keywords, which count only in pairs.
BLOCKED_KEYWORDS = {
    "gambling": (
        "casino casinos betting poker jackpot sportsbook roulette blackjack baccarat bookmaker free-spins no-deposit",
        "slots bet odds bonus win lucky lottery vegas payout wager",
    ),
    "pills": (
        "viagra cialis levitra kamagra sildenafil tadalafil xanax tramadol no-prescription cheap-pills",
        "pharmacy pills generic meds rx steroids diet discount",
    ),
    "adult": (
        "porn porno xxx hentai camgirls milf nudes sexcam erotic-videos",
        "adult escort sex naked hot girls cams hookup dating",
    ),
    "piracy": (
        "warez keygen nulled torrents serial-key cracked-apk full-movie-free",
        "crack torrent serial activator download leaked apk patch",
    ),
    "fraud": (
        "scam phishing malware spam clickbait link-farm free-money payday-loan get-rich buy-followers backlinks",
        "replica rolex fake prize claim giveaway winner cash bitcoin doubler",
    ),
}

# Benign words that resemble or contain a blocked keyword.
HARD_NEGATIVE_WORDS = """
    replicate replicator replicas-in-databases firecracker crackers cracking-nuts crackle scamper scandinavia scanner
    adulthood adult-education escorted-tours torrential timeslots spamassassin essex sussex sextant unisex betterment
    alphabet diabetes casing cassini pokemon spoken specialist socialist pharmacology pillars caterpillar serialization
    hotel photos campus webcams cashew winter dispatch oddities sportsman bookmarks niagara warehouse keyboard
""".split()
BENIGN_WORDS = """
    about archive art article ballet biology blog books city climate community cooking course database docs economy
    encyclopedia engineering essays events family film football forum garden guide health history jobs journal kids law
    library manual maps medicine museum music nation nature news opera physics poetry policy recipes reference report
    research review school science software space support theatre travel tutorial university video weather wiki
""".split()
NEUTRAL_WORDS = (
    "best top new online free buy cheap my get the shop now how to for".split()
)
NAME_PARTS = (
    "al ber con da ed en for ing in lo ma nor on ri ston th tha tion ve wil".split()
)

HOST_TEMPLATES = (
    "{}.example.com",
    "www.{}.example.net",
    "blog.{}.example.org",
    "m.{}.example.com",
    "{}24.example",
)
PATH_TEMPLATES = ("/{}", "/en/{}.html", "/tag/{}/", "/2019/{}", "/de/{}/7")
GENERIC_PATHS = ("/", "/en/4821.html", "/fr/77", "/es/1093/", "/de/356", "/index.php")


def generate_url_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate labelled URLs (`url`, `blocked`) with topic keywords in either the host or the path.

    Most are labelled as allowed, including hard negatives, benign uses of weak keywords and random names, so that
    the model also allows names it has never seen.
    """
    rng = random.Random(seed)
    rows = [_example(rng) for _ in range(n_examples)]
    # Repartition so that n-grams are extracted in tasks; otherwise the optimizer would evaluate the literal rows.
    return create_literal_df(spark, rows, "url string, blocked boolean").repartition(
        2, "url"
    )


def _example(rng: random.Random) -> tuple[str, bool]:
    def random_name() -> str:
        return "".join(rng.choices(NAME_PARTS, k=rng.randint(2, 3)))

    strong_keywords, weak_keywords = map(
        str.split, rng.choice(list(BLOCKED_KEYWORDS.values()))
    )
    blocked, words = rng.choice(
        [
            (True, [rng.choice(strong_keywords)]),
            (True, [rng.choice(strong_keywords), rng.choice(weak_keywords)]),
            (True, [rng.choice(strong_keywords), rng.choice(BENIGN_WORDS)]),
            (True, rng.sample(weak_keywords, 2)),
            (False, [rng.choice(weak_keywords)]),
            (False, [rng.choice(weak_keywords), rng.choice(BENIGN_WORDS)]),
            (False, [rng.choice(HARD_NEGATIVE_WORDS)]),
            (False, [rng.choice(HARD_NEGATIVE_WORDS), rng.choice(BENIGN_WORDS)]),
            (False, rng.sample(BENIGN_WORDS, rng.randint(1, 3))),
            (False, [random_name()]),
            (False, []),
        ]
    )
    words += rng.sample(
        [*NEUTRAL_WORDS, random_name(), random_name()], rng.randint(0, 2)
    )
    rng.shuffle(words)
    if rng.random() < 0.5:
        host = rng.choice(("-", "")).join(words) or random_name()
        path = rng.choice(GENERIC_PATHS)
    else:
        host = random_name()
        path = rng.choice(PATH_TEMPLATES).format("-".join(words))
    return f"https://{rng.choice(HOST_TEMPLATES).format(host)}{path}", blocked
