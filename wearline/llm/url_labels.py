"""Generate a small labelled dataset to bootstrap a URL filter until a crawl has its own labels.

The URLs are synthetic and use the reserved example domains. A quarter are labelled blocked and contain a web spam
keyword in their host or path. Subdomain, domain, language and page number have the same distribution in both classes,
so a model learns only the spam topics, whichever rules it is used with. Synthetic words built from the prefixes and
suffixes of both word lists act as hard negatives, so that a partial match on a blocked word does not cause a block.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from wearline.llm.frames import create_lookup_table

# Keywords for common web spam topics: gambling, drugs, adult content, scams, counterfeits and link farms.
BLOCKED_WORDS = """
    casino poker slots jackpot betting roulette lottery pills viagra cialis steroids weightloss porn xxx escort camgirls
    payday getrich freemoney giveaway replica counterfeit warez keygen spam clickbait backlinks linkfarm malware
    phishing
""".split()

# Words common in the names of legitimate sites.
BENIGN_WORDS = """
    news daily journal times wiki docs guide learn school college library museum science research health garden recipes
    kitchen travel maps weather music film books poetry history sports club forum community city council open data code
    cloud studio design photo market shop home family nature river north green review archive project
""".split()


def generate_seed_labels(
    spark: SparkSession, n_urls: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate (url, blocked) rows, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_benign_word() -> str:
        if rng.random() < 0.5:
            return rng.choice(BENIGN_WORDS)
        prefix_word, suffix_word = rng.choices(
            [word for word in BENIGN_WORDS + BLOCKED_WORDS if len(word) > 5], k=2
        )
        return prefix_word[: rng.randint(2, 4)] + suffix_word[-rng.randint(2, 4) :]

    def generate_example(blocked: bool) -> dict[str, object]:
        n_host_words = rng.randint(1, 2)
        words = [
            generate_benign_word() for _ in range(n_host_words + rng.randint(0, 2))
        ]
        if blocked:
            words[rng.randrange(len(words))] = rng.choice(BLOCKED_WORDS)
        subdomain = rng.choice(["", "www.", "m.", "blog."]) + rng.choice(
            ["-", ""]
        ).join(words[:n_host_words])
        path_segments = [
            rng.choice(["en", "de", "fr", "es"]),
            *words[n_host_words:],
            str(rng.randrange(1000)),
        ]
        url = f"https://{subdomain}.example.{rng.choice(['com', 'net', 'org'])}/{'/'.join(path_segments)}"
        return {"url": url + rng.choice(["", "/", ".html"]), "blocked": blocked}

    return create_lookup_table(
        spark,
        (generate_example(i % 4 == 0) for i in range(n_urls)),
        "url string, blocked boolean",
    )
