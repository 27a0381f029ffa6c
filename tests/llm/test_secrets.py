"""Secret findings: held-out accuracy on made-up credentials, and odd rows."""

import random
from collections import Counter

from listing_analytics.llm.secrets import assigned_to_key, find_secrets, secret_candidates


def rows(seed, count):
    """Texts with a made-up credential, a long word or a long number each."""
    rng = random.Random(seed)
    kinds = [
        lambda: f'token = "{rng.getrandbits(160):040x}"',
        lambda: "the " + "".join(rng.choices(["keit", "lich", "heit", "ung"], k=6)),
        lambda: f"no {rng.randint(10**17, 10**18)}",
    ]
    return [(seed * 10_000 + i, f"keit lich heit {kinds[i % 3]()} and so on", f"src{i % 4}", i % 3 == 0) for i in range(count)]


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, source string, score boolean"
    train = spark.createDataFrame(rows(1, 900), schema)
    odd = [(None, None, None, None), (-1, "", "", None), (-2, "a" * 100_000, None, None), (-3, 'x' * 15, "", None)]
    test = spark.createDataFrame(rows(2, 600) + odd, schema)
    out = find_secrets(test, assigned_to_key(secret_candidates(train))).collect()
    assert len(out) == 601
    expected = {row[0]: row[3] for row in rows(2, 600)} | {-2: False}
    assert sum(r.is_secret == expected[r.doc_id] for r in out) >= 595
    assert find_secrets(test.where("doc_id < 0")).collect()[0].is_secret is False
    assert find_secrets(test.where("false")).collect() == []


def test_every_run_of_a_word_is_a_finding(spark):
    # Made-up credentials.
    a, b = "0a1b2c3d4e" * 4, "9f8e7d6c5b" * 4
    text = f'see {{"token":"{a}","secret":"{b}"}} and {b}'
    found = secret_candidates(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, source string"))
    assert sorted((r.place, r.run, r.value) for r in found.collect()) == [(1, 0, a), (1, 1, b), (3, 0, b)]


def test_assigned_values_are_secrets_with_and_without_spaces(spark):
    rng = random.Random(4)
    # Made-up credentials in the usual forms, and ordinary checksums.
    forms = ['token = "{}"', 'token="{}"', "API_KEY={}", "AWS_SECRET_ACCESS_KEY={}", 'x {{"id":1,"password":"{}"}}', "http://a.b/?n=1&token={}&m=2"]
    forms += ["commit {}", "sha1={}", '{{"token":"short","etag":"{}"}}']
    values = [f"{rng.getrandbits(160):040x}" for _ in range(900)]
    data = [(i, f"some text {forms[i % 9].format(value)} goes on", "x") for i, value in enumerate(values)]
    frame = spark.createDataFrame(data, "doc_id long, text string, source string")
    labels = {(r.id, r.value): r.label for r in assigned_to_key(secret_candidates(frame)).collect()}
    assert all(labels[i, value] == (i % 9 < 6) for i, value in enumerate(values))
    compact = frame.where("doc_id % 9 not in (0, 4, 5)")
    scored = {(r.doc_id, r.value): r.is_secret for r in find_secrets(compact).collect()}
    assert all(scored[i, value] == (i % 9 < 6) for i, value in enumerate(values) if i % 9 not in (0, 4, 5))


#: Made-up findings labelled by hand, in wordings that the library's own examples do not have.
LABELLED_BY_HAND = {
    True: [
        "AKIA{upper}", "my account still has AKIA{upper} in it", "Authorization: Bearer {hex}", "auth header: token {hex}",
        "DB_PASSWORD={mixed}", "config['api_key'] = '{mixed}'", "--password {mixed} --host db", "do not share {hex} with anyone",
    ],
    False: [
        "token_count: sha1-{hex}", "fixed in commit {hex} yesterday", "git checkout revision {hex}", 'ETag: "{hex}"', "the checksum is {hex}",
        "tokenization_of_everything", "password: please-choose-a-better-one", "Donaudampfschifffahrtsgesellschaft", "tel 12345678901234567890",
    ],
}


def test_findings_labelled_by_hand(spark):
    rng = random.Random(5)
    draw = lambda letters, count: "".join(rng.choices(letters, k=count))
    upper, mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    filled = lambda form: form.format(upper=draw(upper, 16), hex=draw("0123456789abcdef", 40), mixed=draw(mixed, 32))
    data = [(filled(form), form, label) for label, forms in LABELLED_BY_HAND.items() for form in forms for _ in range(20)]
    frame = spark.createDataFrame([(i, text, None) for i, (text, *_) in enumerate(data)], "doc_id long, text string, source string")
    found = {r.doc_id for r in find_secrets(frame).where("is_secret").collect()}
    right = sum(data[i][2] for i in found)
    wrong = Counter(form for i, (_, form, label) in enumerate(data) if label != (i in found))
    assert right / len(found) >= 0.9, wrong
    assert right / sum(label for *_, label in data) >= 0.9, wrong
    assert not {"AKIA{upper}", "Authorization: Bearer {hex}", "token_count: sha1-{hex}"} & {form for form, count in wrong.items() if count > 2}
