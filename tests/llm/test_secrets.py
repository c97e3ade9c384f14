import re

from shelfwise.llm import secrets
from tests.llm.tables import documents, odd_documents

# All credentials here are made up for the tests.
ACCESS = "AKIA" + "Q7" * 8
HEXED = "0123456789abcdef" * 2


def test_known_shapes_and_their_spans():
    text = f"é password = 'abcdef' token: short api-key=xxxxxxxx {ACCESS} {HEXED} AKIAQ deadbeef"
    assert [(s.kind, text[s.start : s.end]) for s in secrets.shaped(text)] == [
        ("assign", "password = 'abcdef"),
        ("access", ACCESS),
        ("hex", HEXED),
    ]
    assert [s.kind for s in secrets.shaped("API_KEY=abcdef APIKEY:ghijkl")] == ["assign", "assign"]
    assert not secrets.shaped("paſſword=abcdefgh")  # long s is no letter s


def test_literals_reach_sensitive_names_through_constants():
    value = "q9ZtR2vLx8KmW4pB"
    text = f'part = "{value}"\nother = part\nservice.privateKey = other\ncolor = "{value[::-1]}"'
    assert [text[s.start : s.end] for s in secrets.assigned(text)] == [value]


def test_placeholders_and_plain_settings_are_left_alone():
    text = 'db_pwd = "changeme"\nauth_key: ${AUTH_KEY}\nkeyboard = "qwertyuiopasdfgh"\nprivate_key = "<your key here>"'
    assert secrets.assigned(text) == []


def test_hints_miss_no_finding(spark):
    texts = [f"x {HEXED}", ACCESS, "SECRET\"  :  'abcdef", "passwd=abcdef", "db_pwd := 'q9ZtR2vLx8KmW4pB7'", "nothing here", None, ""]
    found = {r["doc_id"]: len(r["spans"]) for r in secrets.scan(documents(spark, texts)).collect()}
    assert found == {i: len(secrets.find(t or "")) for i, t in enumerate(texts)}
    assert [found[i] for i in range(8)] == [1, 1, 1, 1, 1, 0, 0, 0]


def test_hints_cover_every_sensitive_name(spark):
    parts = [*secrets.SENSITIVE, *(f"{a}_{b}" for a in secrets.SENSITIVE for b in secrets.SENSITIVE), "ssh_private", "signingAccess"]
    names = [name for name in parts if secrets.sensitivity(name) >= 2]
    value = "q9ZtR2vLx8KmW4pB"
    docs = documents(spark, [f'{name} = "{value}"' for name in names])
    assert {names[r["doc_id"]] for r in secrets.scan(docs).collect() if r["spans"]} == set(names)
    assert not [r["text"] for r in secrets.redact(docs).collect() if value in r["text"]]


def test_redaction_removes_every_finding(spark):
    docs = documents(spark, [f"a {ACCESS} b {HEXED}{HEXED} c", None, "clean"])
    assert [r["text"] for r in secrets.redact(docs).orderBy("doc_id").collect()] == ["a [secret] b [secret] c", None, "clean"]
    odd = odd_documents(spark)
    assert secrets.redact(odd).exceptAll(odd).count() == 0
    assert secrets.scan(odd.limit(0)).count() == 0
    assert not re.search("secret", secrets.scan(odd).select("spans").limit(1).collect()[0]["spans"].__repr__())
