import random
import re
from tests.support import assert_same_rows, make_df
from tripmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    index_rules,
    apply_url_rules,
    create_rules_df,
)


def matches_pattern(pattern, url):
    body = pattern.removeprefix("||").removesuffix("|")
    wildcards = {"*": ".*", "^": r"([^\w.%-]|\Z)"}
    regex = "".join(
        wildcards.get(character, re.escape(character)) for character in body
    )
    regex = re.compile(regex + r"\Z" * pattern.endswith("|"), re.ASCII)
    starts = range(len(url) + 1)
    if pattern.startswith("||"):
        host = re.split("[/?]", url)[0]
        starts = [0, *(dot.end() for dot in re.finditer(r"\.", host))]
    elif pattern[0].isalnum():
        starts = [start for start in starts if not url[:start][-1:].isalnum()]
    return any(regex.match(url, start) for start in starts)


def test_indexed_verdicts_match_brute_force(spark):
    rng = random.Random(12)
    url_parts = ["ad", "ads", "b1", "x", "y", ".", ".", "/", "/", "-", "?", "(", "_"]

    def make_random_pattern():
        body = "".join(rng.choices([*url_parts, "*", "^", "^"], k=rng.randint(3, 5)))
        return rng.choice(["", "||"]) + body + rng.choice(["", "", "|"])

    rules = [
        (make_random_pattern(), rng.choice([ALLOW, BLOCK]), rng.randrange(2))
        for _ in range(300)
    ]
    urls = ["".join(rng.choices(url_parts, k=rng.randrange(12))) for _ in range(400)]
    expected = []
    for url in urls:
        matching_rules = (rule for rule in rules if matches_pattern(rule[0], url))
        ranked = [
            (priority, len(pattern), action, pattern)
            for pattern, action, priority in matching_rules
        ]
        *_, action, pattern = max(ranked, default=("none", None))
        expected.append((f"http://{url}#ad.x/", action, pattern))
    urls_df = make_df(spark, [row[:1] for row in expected], "url string")
    verdicts_df = apply_url_rules(
        urls_df, create_rules_df(spark, rules), default="none"
    )
    assert_same_rows(verdicts_df.select("url", "verdict", "pattern"), expected)
    assert len({row[2] for row in expected}) > 20


def test_indexes_rule_by_rarest_complete_token(spark):
    url_tokens_df = make_df(
        spark, zip(["com"] * 9 + ["shop"] * 3 + ["cart"]), "token string"
    )
    expected_tokens = {
        "||shop.com/": "shop",
        "||shop.com/cart": "shop",
        "/cart^": "cart",
        "*shop*": "",
    }
    rules_df = create_rules_df(
        spark, [(pattern, BLOCK, 0) for pattern in expected_tokens]
    )
    assert_same_rows(
        index_rules(rules_df, url_tokens_df).select("pattern", "token"),
        expected_tokens.items(),
    )
