"""Synthetic training data for the secret tagger: credentials and hard negatives in corpus text.

Real secrets are unlabelled and too rare to train on. All values are randomly generated, and none
is a working credential.
"""

from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

_ALPHANUMERIC = ascii_letters + digits
_HEX = "0123456789abcdef"
_KEY_PREFIXES = ("ghp_", "glpat-", "xoxb-", "sk-", "sk_live_", "hf_", "npm_", "AIza")
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey auth credential"
)
_NON_SECRET_NAMES = (
    "name host port path user id uuid version timeout mode url title date"
)
_WORDS = """
    account backup client default report server summer window value request manager international
    configuration data file get set list new open main index reader factory
""".split()
_ASSIGNMENT_TEMPLATES = (
    "{}=@",
    "{} = @",
    '{} = "@"',
    "{}: @",
    '"{}": "@",',
    "{}='@'",
    "--{} @",
)
_PHRASE_TEMPLATES = (
    "@",
    "Authorization: Bearer @",
    "Basic @",
    "the password is @",
    "my key is @",
)
_PROSE = (
    "the password is required and the token is missing",
    "Keep the secret safe, since a private key gives access to the API.",
    "Forgot your password? The key to basic auth is a bearer token",
    "",
)


def generate_examples(
    contexts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, range]]:
    """Yield lines with the character range of the injected secret (empty for negative examples)."""
    rng = Random(seed)
    for _ in range(count):
        context = rng.choice(contexts if contexts and rng.random() < 0.75 else _PROSE)
        words = context.split(" ")
        insert_at = rng.randint(0, len(words))
        is_secret = rng.random() < 0.4
        template, value = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        prefix, _, suffix = template.rpartition("@")
        separator = rng.choice(" \n")
        before = " ".join(words[:insert_at]) + separator + prefix
        line = before + value + suffix + separator + " ".join(words[insert_at:])
        yield line, range(len(before), len(before) + is_secret * len(value))


def _generate_secret(rng: Random) -> tuple[str, str]:
    scope = rng.choice(["", "", "db_", "access_", "client_"])
    name = scope + rng.choice(_SECRET_NAMES.split())
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name.upper()])
    )
    if rng.random() < 0.3:
        word = rng.choice(_WORDS)
        password = rng.choice([word, word.title()]) + _random_string(rng, digits, 2, 4)
        password = rng.choice([password, _random_string(rng, _ALPHANUMERIC, 8, 16)])
        return rng.choice([assignment, assignment, "the password is @"]), password
    key = rng.choice(
        [
            rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
            "AKIA" + _random_string(rng, ascii_uppercase + digits, 16, 16),
            _random_string(rng, _HEX, 32, 64),
            _random_string(rng, _ALPHANUMERIC + "+/", 28, 64),
            "eyJ"
            + ".".join(
                _random_string(rng, _ALPHANUMERIC + "-_", 20, 44) for _ in range(3)
            ),
        ]
    )
    return rng.choice([assignment, "@", rng.choice(_PHRASE_TEMPLATES)]), key


def _generate_hard_negative(rng: Random) -> tuple[str, str]:
    words = rng.choices(_WORDS, k=rng.randint(1, 4))
    numbers = [_random_string(rng, digits, 1, 4) for _ in range(rng.randint(2, 4))]
    value = rng.choice(
        [
            _random_string(rng, digits, 1, 20),
            _random_string(rng, rng.choice([ascii_lowercase, ascii_uppercase]), 3, 30),
            rng.choice(".-/: ").join(numbers),
            rng.choice("_-./").join(words),
            "_".join(words).upper(),
            words[0] + "".join(map(str.title, words[1:])),
            f"{words[0]}.{numbers[0]}@{words[-1]}{numbers[1][0]}.example.com",
            f"https://www.example.com/{'/'.join(words)}/{numbers[0]}",
            "-".join(
                _random_string(rng, _HEX, size, size) for size in (8, 4, 4, 4, 12)
            ),
            rng.choice([words[0], words[0].title()]) + numbers[0],
        ]
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice(_NON_SECRET_NAMES.split())
    )
    return rng.choice([assignment, "@"]), value


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
