"""Secrets in made-up configuration and source text; no value is a real credential."""

from __future__ import annotations

import hashlib
import time

from ledgerloom.llm.secret_scan import find_secrets, redact, redact_secrets, scan_secrets

HEX = "0123456789abcdef" * 2


def _found(text):
    return [(s.kind, text[s.start : s.end]) for s in find_secrets(text)]


def test_known_shapes():
    text = f'é Password="hunter22x" token: short AKIAABCDEFGHIJKL AKIASHORT {HEX} API_KEY=abcdefgh'
    assert _found(text) == [
        ("assign", 'Password="hunter22x'),
        ("access", "AKIAABCDEFGHIJKL"),
        ("hex", HEX),
        ("assign", "API_KEY=abcdefgh"),
    ]
    assert _found("token=token=xyz") == [("assign", "token=token=xyz")]
    # A failing match uses up its text.
    assert _found("token=token=x") == []
    assert _found("toKen=abcdefgh1") == []


def test_literals_by_name_and_constant():
    value = "xK9-vQ2!pL7z"
    text = f"base = '{value}'\ncolour = 'aB3$dE5fG7'\ndb_pwd = base\ncredential: 'Zt8!' + 'rW3#mN6'\n"
    assert _found(text) == [("literal", value), ("literal", "Zt8!"), ("literal", "rW3#mN6")]
    assert _found("The key: everything is fine. pwd = changeme-1234") == []


def test_phrases_short_names_and_pins():
    phrase = "correct horse battery staple"
    text = f'passphrase = "{phrase}"\nDB_PASS = "x7Kq92mLpR4t"\ncard_pin: 4829\npin = "aB3-dE5fG7hJ"\n'
    assert [v for _, v in _found(text)] == [phrase, "x7Kq92mLpR4t", "4829", "aB3-dE5fG7hJ"]
    assert phrase not in redact(f'password = "{phrase}"') and "staple" not in redact(f'my_pwd = "{phrase}"')
    assert _found(f'title = "{phrase}"\nkey = "{phrase}"\nled_pin = 13\nzip = 48291') == []


def test_digest_and_redaction(spark, table, odd_rows):
    text = f"a token = '{HEX}' b"
    rows = {r["doc_id"]: r for r in scan_secrets(table([(1, text), *odd_rows])).collect()}
    spans = f"assign:2:{2 + len(text) - 5},hex:11:43"
    assert (rows[1]["n_assign"], rows[1]["n_access"], rows[1]["n_hex"]) == (1, 0, 1)
    assert rows[1]["spans"] == spans and rows[1]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    for i in (900, 901, 902, 903, 906):
        assert rows[i]["spans"] == "" and rows[i]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    docs = table([(1, text), *odd_rows])
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    row = clean.where("doc_id = 1").first()
    assert row["text"] == "a token = '[secret]' b" and row["n_chars"] == len(row["text"])
    assert redact(None) is None and redact("plain") == "plain"


def test_a_value_of_many_parts_is_found_whole():
    # Made-up secret, put together from 40 pieces over two names.
    pieces = [f'"{chr(97 + i % 26)}{i % 10}{chr(90 - i % 26)}"' for i in range(40)]
    text = "part = " + " + ".join(pieces[:20]) + "\ncredential = part + " + " + ".join(pieces[20:]) + "\n"
    assert [kind for kind, _ in _found(text)] == ["literal"] * 40
    doubled = 'x = "aB3dE6gH9"\n' + "x = x + x\n" * 200 + "credential = x\n"
    assert _found(doubled) == [("literal", "aB3dE6gH9")]


def test_ordinary_code_and_prose_stay():
    text = (
        "const key = props.itemKey1;\nforeign_key = models.ForeignKey(User)\nsignature = inspect.signature(func)\n"
        "key: Introduction\ntoken_count = len(tokens)\nsecret_key = settings.SECRET_KEY_V2\nauth = Auth0Client(a, b)\n"
        "sort_key = row[1]\nsalt: Sea-salt\npass = pass2\n"
    )
    assert _found(text) == [] and redact(text) == text


def test_unquoted_values_of_settings_are_found():
    # Made-up values.
    text = "export DB_PASS=x7Kq92mLpR4t\nprivate-key: 9f-Qz!83hd-K2\n"
    assert [v for _, v in _found(text)] == ["x7Kq92mLpR4t", "9f-Qz!83hd-K2"]


def test_long_code_takes_linear_time():
    def seconds(lines):
        start = time.process_time()
        text = 'key = "aB3dE6gH9"\n' + 'key = key + "b"\nmy_key = key + "c"\n' * lines
        assert _found(text)
        return time.process_time() - start

    assert seconds(8_000) < 25 * max(seconds(1_000), 0.01)
