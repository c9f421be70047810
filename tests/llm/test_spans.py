"""Personal data and secrets against their plain patterns.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from lectern.llm import personal_data, secrets


def plain_personal(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [("ip", *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        out += [("card", *m.span())] if 12 <= len(digits) <= 19 and personal_data.luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [("phone", *m.span())] if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return sorted(out, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def plain_secrets(text):
    assign = r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_base_kinds_equal_their_patterns():
    rng = random.Random(1)
    personal = ["a", "b.c", "@", "@x.y", ".", "1", "22", "333", "4444", "+", "-", " ", "(", ")", "é", "4111111111111111", "10.0.0.1", ".5", "+49 30", "٣", "\n", "%"]
    secret = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "ſecret", "'", '"', " ", "=", ":", "==", "abcdefgh", "abc", "12345678/", "AKIA", "ABCDEFGHIJKL", "deadbeef" * 4, "é", "\n", "_", "K", "toKen"]
    number = 0
    for _ in range(20000):
        text = "".join(rng.choice(personal) for _ in range(rng.randint(0, 14)))
        found = [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS]
        assert found == plain_personal(text), text
        number += len(found)
        text = "".join(rng.choice(secret) for _ in range(rng.randint(0, 14)))
        found = [s for s in secrets.find_secrets(text) if s[0] in secrets.BASE_KINDS]
        assert found == plain_secrets(text), text
        number += len(found)
    assert number > 5000


def test_spans_behind_cues():
    text = "IBAN: DE89 3704 0044 0532 0130 00, account no. 12345678, ftp://joe:pw1@host.example/x"
    assert [(k, text[a:b]) for k, a, b in personal_data.find_spans(text) if k not in personal_data.BASE_KINDS] == [
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("account", "12345678"),
        ("login", "joe:pw1"),
    ]
    assert personal_data.find_spans("IBAN DE00 3704 0044 0532 0130 00 is no account: none") == []


def test_constants_reach_sensitive_names():
    text = 'k = "s3cr3t!value"\nother = "harmless text"\ndb_password = k\nprivate_key: "abc def ghi"\n'
    assert [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)] == [
        ("constant", "s3cr3t!value"),
        ("literal", "abc def ghi"),
    ]


def secret_texts(text, *kinds):
    return [(k, text[a:b]) for k, a, b in secrets.find_secrets(text) if k in kinds]


def test_quoted_secrets_with_special_characters():
    assert secret_texts('password = "p@ssw0rd!xyz"', *secrets.KINDS) == [("literal", "p@ssw0rd!xyz")]
    assert secret_texts('token = "abcdefgh!xyz"', "literal") == [("literal", "abcdefgh!xyz")]
    assert secret_texts('token = "abcdefghxyz"', "literal") == []


def test_account_numbers_before_other_words():
    number = "DE89 3704 0044 0532 0130 00"
    for behind in (" BIC COBADEFFXXX", " 2024", " EUR 100 A", "", " Bank"):
        text = f"IBAN: {number}{behind}"
        assert [text[a:b] for k, a, b in personal_data.find_spans(text) if k == "iban"] == [number]


def test_unquoted_values_of_configuration_files():
    key = "wJalrXUt/K7MDENG+made/up"
    text = f"AWS_SECRET_ACCESS_KEY={key}\nexport DB_PASSWORD_PROD=hunterhunter # old\n  private_key: ab!cd ef gh\n"
    assert secret_texts(text, "literal") == [("literal", v) for v in (key, "hunterhunter", "ab!cd ef gh")]
    code = "def f(given_token):\n    self.token_now = given_token\n    password_2 = ask(user)\nThe secret key: nobody knows it"
    assert secret_texts(code, "literal") == []


def test_constants_pass_through_names_in_text_order():
    assert secret_texts('a = "made up 1"; b = a; password = b', "constant") == [("constant", "made up 1")]
    text = 'k = "made up 1"\npassword = k\nk = "made up 2"\npassword = k\nk = "harmless text"\n'
    assert secret_texts(text, "constant") == [("constant", "made up 1"), ("constant", "made up 2")]
    assert secret_texts('password = k\nk = "made up 3"\n', "constant") == [("constant", "made up 3")]


def test_long_names_count_as_a_whole():
    name = "secret." + "part." * 30 + "value"
    assert secret_texts(f'{name} = "made up 1"', "literal") == [("literal", "made up 1")]


def test_odd_documents(odd_docs, no_docs, odd_rows):
    for operator, find in ((personal_data.personal_data, personal_data.find_spans), (secrets.secrets, secrets.find_secrets)):
        found = [(r.doc_id, [tuple(s) for s in r.found]) for r in operator(odd_docs).collect()]
        assert sorted(found, key=str) == sorted([(r[0], find(r[1] or "")) for r in odd_rows], key=str)
        assert operator(no_docs).collect() == []


@pytest.mark.parametrize(
    ("text", "found"),
    [  # all values are made up for the test
        ("password = \"it's a secret!\"", ["it's a secret!"]),
        ('password = "ab\\"cd!efgh"', ['ab\\"cd!efgh']),
        ('const dbPassword: string = "p@ss w0rd!xyz";', ["p@ss w0rd!xyz"]),
        ('password: str = "p@ss w0rd!xyz"', ["p@ss w0rd!xyz"]),
        ('password: Optional[str] = "p@ss w0rd!xyz"', ["p@ss w0rd!xyz"]),
        ('DB_PWD="hunter2!hunter2"', ["hunter2!hunter2"]),
        ("PWD=/home/someone/work", []),
        ('password = """p@ss w0rd!xyz"""', ["p@ss w0rd!xyz"]),
        ('password = """p@ss\n"w0rd"!xyz"""', ['p@ss\n"w0rd"!xyz']),
        ('password = \\\n    "p@ss w0rd!xyz"', ["p@ss w0rd!xyz"]),
        ('password =\n    "p@ss w0rd!xyz"', ["p@ss w0rd!xyz"]),
        ('k = "harmless text"\nk = load()\npassword = k\n', []),
        ('k = "harmless text"\nk = "w0rd p@ss!"\npassword = k\n', ["w0rd p@ss!"]),
        ('k = "harmless text"\nif k == "another text":\n    password = k\n', ["harmless text"]),
        ('login(password=k)\nk = "w0rd p@ss!"\n', ["w0rd p@ss!"]),
        ('note = "password = k, token: t"\nk = "harmless text"', []),
        ('password = ""\nx = "harmless text"', []),
    ],
)
def test_literals_of_every_syntax(text, found):
    spans = [s for s in secrets.find_secrets(text) if s[0] not in secrets.BASE_KINDS]
    assert [text[a:b] for _, a, b in spans] == found
