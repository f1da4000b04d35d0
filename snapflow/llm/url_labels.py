"""A seed dataset of labelled URLs, for users who have no training data yet.

The URLs are synthesized from word lists under reserved domains. A model trained on them covers these categories in
English, with limited coverage of three other languages, and learns nothing about real sites.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Keywords for common blocklist categories.
BLOCKED_WORDS = {
    "gambling": "casino casinos poker bets betting bookmaker sportsbook gambling gamble slots jackpot lottery lotto "
    "roulette blackjack baccarat bingo wager freespins sportwetten apuestas",
    "adult": "adult porn porno xxx sex sexy nude nudes naked erotic erotik escort escorts camgirls fetish hentai "
    "hookup milf nsfw stripchat sexo sexe",
    "pharmacy": "pills viagra cialis levitra steroids tramadol xanax phentermine noprescription cheapmeds",
    "adverts": "ads adserver adnetwork adclick adtrack popunder popups clickbait clicktracker retargeting",
    "spam": "spam linkfarm backlinks autoblog bulkmail buyfollowers getrich makemoney replica",
    "piracy": "warez torrent torrents keygen cracked nulled serialz pirated",
    "fraud": "phishing malware ransomware carding payday giveaway scam fakeid verifyaccount",
}
# Hard negatives: benign words that contain or resemble a blocked word.
LOOKALIKE_WORDS = (
    "essex sussex middlesex sextant sextet unisex alphabets diabetes sherbets better beta timeslots pilots plots "
    "spoker pokemon adulthood adultery denuded nudge snaked exotic resort spills pillars caterpillar asteroids "
    "specialist socialist downloads roads threads heads loadserver readserver bugtracker tracker tracking issuetracker "
    "antispam spanish backlinen torrential replication cracker firecracked scamper escambia paydirt plotto lotus "
    "pottery hookah milford gambit gambia bookmarks wagner binge"
).split()
BENIGN_WORDS = (
    "news wiki docs library science museum recipes travel garden school university forum journal weather history music "
    "health sports books research city archive photo code energy language maps film nature theatre studio market games "
    "bank pharmacy clinic video chat free online best shop store cards money download help about contact article post "
    "page search login account zeitung wetter reisen cuisine voyage noticias salud"
).split()

DEFAULT_EXAMPLE_COUNT = 20_000


def generate_seed_labels(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 1
) -> DataFrame:
    """Generate ``url`` and ``blocked`` rows. A third contain a blocked word and a third contain a lookalike instead."""
    rng = random.Random(seed)
    blocked_words = " ".join(BLOCKED_WORDS.values()).split()

    def generate_word() -> str:
        """Generate a benign word. Some reuse parts of blocked and benign words so a fragment alone does not block a URL."""
        random_letters = "".join(
            rng.choices("aaabcdeeeefghhiiklmnnoopprrssttuvwy", k=rng.randint(3, 9))
        )
        head, tail = rng.choices(
            [word for word in (*blocked_words, *BENIGN_WORDS) if len(word) > 5], k=2
        )
        return rng.choice(
            [
                random_letters,
                head[:3] + random_letters[:2] + tail[-3:],
                *rng.choices(BENIGN_WORDS, k=2),
            ]
        )

    def generate_url(keywords: list[str]) -> str:
        host_words = [generate_word() for _ in range(rng.randint(1, 2))]
        path_words = [generate_word() for _ in range(rng.randint(0, 2))]
        target_words = path_words if path_words and rng.random() < 0.4 else host_words
        target_words[rng.randrange(len(target_words))] = rng.choice(keywords)
        subdomain = rng.choice(["", "", "www.", "m.", "blog.", "shop."])
        tld = rng.choice(["com", "net", "org"])
        language = rng.choice(["", "", "/en", "/de", "/fr", "/es", "/it"])
        number = rng.randrange(10**5)
        path = "/".join([language, *path_words]) + rng.choice(
            ["", "/", f"/{number}", f"/{number}.html"]
        )
        return f"https://{subdomain}{rng.choice('--.').join(host_words)}.example.{tld}{path}"

    word_lists = [
        (blocked_words, LOOKALIKE_WORDS, BENIGN_WORDS)[i % 3] for i in range(count)
    ]
    return spark.createDataFrame(
        pa.table(
            {
                "url": list(map(generate_url, word_lists)),
                "blocked": [words is blocked_words for words in word_lists],
            }
        )
    )
