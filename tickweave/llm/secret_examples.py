"""Synthetic training examples for the secret tagger. All credentials are randomly generated fakes.

Real secrets are rare and should not be collected. Instead, credentials in well-known formats and
hard negatives are injected into corpus excerpts and small configuration files.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"

# Config keys that typically hold credentials, and keys that hold non-sensitive settings.
SECRET_NAMES = (
    "access_key api_key apikey auth client_secret credential passphrase passwd password private_key pwd secret token"
).split()
NON_SECRET_NAMES = (
    "author date email host id mode name path port timeout url user version".split()
)
ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}='{}'",
    "{}={}",
    "{} = {}",
    "{}: {}",
    '"{}": "{}"',
)
FALLBACK_PROSE = "Please keep your password and every token secret, and do not share the key with anyone else."


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[tuple[int, int]]]]:
    """Generate `count` texts, each paired with the code point spans of its injected secrets."""
    generator = _ExampleGenerator(seed)
    contexts = [excerpt for excerpt in excerpts if excerpt.strip()] + [FALLBACK_PROSE]
    return [generator.example(contexts[i % len(contexts)]) for i in range(count)]


class _ExampleGenerator(random.Random):
    def example(self, context: str) -> tuple[str, list[tuple[int, int]]]:
        words = [word for word in context.split() if word.isalpha()] or ["value"]
        if self.random() < 0.25:
            text = ""
            tail = ""
            n_items = self.randint(1, 5)
            separator = "\n"
        else:
            insert_pos = self.choice(
                [
                    0,
                    *(
                        i + 1
                        for i, character in enumerate(context)
                        if character.isspace()
                    ),
                ]
            )
            text = context[:insert_pos]
            tail = context[insert_pos:]
            n_items = 1
            separator = " "
        spans = []
        for _ in range(n_items):
            prefix, secret, suffix = self.item(words)
            if secret:
                spans.append(
                    (len(text) + len(prefix), len(text) + len(prefix) + len(secret))
                )
            text += prefix + secret + suffix + separator
        return text + tail, spans

    def item(self, words: list[str]) -> tuple[str, str, str]:
        """Generate a (prefix, secret, suffix) tuple. The secret is empty for negative examples."""
        random_value = self.random()
        template = self.choice(ASSIGNMENT_TEMPLATES)
        apply_case = self.choice([str.lower, str.lower, str.upper])
        if random_value < 0.35:
            prefix, _, suffix = template.format(
                apply_case(self.choice(SECRET_NAMES)), "\0"
            ).partition("\0")
            return (
                prefix,
                self.key() if self.random() < 0.6 else self.password(words),
                suffix,
            )
        if random_value < 0.55:
            prefix = self.choice(["", "", "", "Bearer ", "Authorization: Bearer "])
            return prefix, self.key(), self.choice(["", "", ".", ","])
        if random_value < 0.75:
            return (
                template.format(
                    apply_case(self.choice(NON_SECRET_NAMES)), self.harmless(words)
                ),
                "",
                "",
            )
        return self.harmless(words) + self.choice(["", "", ".", ",", "!"]), "", ""

    def key(self) -> str:
        return self.choice(
            [
                self.text(HEX, 32, 64),
                self.text(HEX.upper(), 32, 64),
                self.text(ALPHANUMERIC, 20, 48),
                self.text(ALPHANUMERIC + "+/", 38, 43) + self.choice(["", "=", "=="]),
                self.choice(["AKIA", "ASIA"])
                + self.text(string.ascii_uppercase + string.digits, 16, 16),
                self.choice(["ghp_", "sk_live_", "sk-", "AIza", "glpat-"])
                + self.text(ALPHANUMERIC, 24, 40),
                f"xoxb-{self.text(string.digits, 10, 12)}-{self.text(ALPHANUMERIC, 24, 24)}",
                ".".join(
                    prefix + self.text(ALPHANUMERIC, 20, 44)
                    for prefix in ("eyJ", "eyJ", "")
                ),
            ]
        )

    def password(self, words: list[str]) -> str:
        word = self.choice([str.lower, str.title])(self.choice(words)).ljust(5, "x")
        word_password = word + self.choice(["", "!", "_", "-"]) + self.digits(1, 4)
        return self.choice([word_password, self.text(ALPHANUMERIC, 8, 16)])

    def harmless(self, words: list[str]) -> str:
        word1, word2, word3 = self.choices(words, k=3)
        return self.choice(
            [
                word1,
                self.choice(SECRET_NAMES),
                self.digits(1, 19),
                ".".join(self.digits(1, 3) for _ in range(self.randint(2, 4))),
                "-".join(self.digits(2, 4) for _ in range(3)),
                f"+{self.digits(1, 2)} ({self.digits(3, 3)}) {self.digits(3, 3)}-{self.digits(4, 4)}",
                f"{word1}.{self.choice([word2, self.digits(1, 4)])}@{word3}{self.digits(0, 2)}.example.org",
                f"https://{word1}.example.com/{word2}/{self.digits(1, 6)}",
                f"/{word1}/{word2}_{word3}.txt",
                word1 + word2.title() + word3.title(),
                f"{word1} {word2}{word3}".upper(),
                word1 + self.digits(1, 3),
            ]
        )

    def digits(self, min_length: int, max_length: int) -> str:
        return self.text(string.digits, min_length, max_length)

    def text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
