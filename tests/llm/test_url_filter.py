import random
import re
from collections import Counter
from functools import partial
from hashlib import sha256

import pytest

from tests.llm.support import (
    create_df,
    extra_columns_preserved,
    records,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql
from vitrine.llm import jobs, jobs_sql, url_filter
from vitrine.llm.url_filter import apply_url_rules

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def brute_force_url_filter(url, rules, default):
    url_without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", url_without_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return url, host, path, rule, verdict


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, data_dir), jobs_sql.URL_VERDICTS, data_dir
    )


def test_matches_brute_force_when_rules_exceed_broadcast_limit(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(url_filter, "lookup", partial(url_filter.lookup, most=0))
    rng = random.Random(1)

    def generate_host_and_path(max_depth):
        labels = rng.choices(["a", "ba", "b"], k=rng.randint(0, max_depth))
        return (
            ".".join([*labels, "test"]),
            ("/" + "".join(rng.choices("x/é", k=4)))[: rng.randint(0, max_depth + 2)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(60)
    ]
    urls = [
        "https://"
        + "".join(generate_host_and_path(3))
        + rng.choice(["", "?q=/x/", "#/x"])
        for _ in range(400)
    ]
    urls += [None, "", "a.test/x", "://", "HTTP://A.TEST/X", "x://É.test/"]
    urls += ["x://test:80/", "x://test./", "x://a..test/\n"]
    urls += [
        "x:/y?u=http://a.test/x",
        f"x://{'a.' * 20_000}test{'/x' * 50_000}",
        *["http://b.test/x/"] * 300,
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [(None, url) for url in urls]),
        "Host",
        "verdict",
        "won",
    )
    rows = records(
        apply_url_rules(pages, create_df(spark, RULE_SCHEMA, rules), default="block")
    )
    assert extra_columns_preserved(rows)
    actual = Counter(
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    )
    assert actual == Counter(
        brute_force_url_filter(url, rules, "block") for url in urls
    )


def test_hash_prefix_collision_is_not_a_match(spark):
    seen, host_index = {}, 0
    while (prefix := sha256(f"h{host_index}.test/".encode()).digest()[:4]) not in seen:
        seen[prefix], host_index = host_index, host_index + 1
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [(1, f"http://h{host_index}.test/"), (2, f"http://h{seen[prefix]}.test/")],
    )
    result = apply_url_rules(
        pages, create_df(spark, RULE_SCHEMA, [("block", f"H{host_index}.test", "/")])
    )
    assert dict(result.select("page_id", "verdict").collect()) == {
        1: "block",
        2: "allow",
    }


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    pages = create_df(spark, PAGE_SCHEMA, [(1, "http://a.test/")])
    assert [
        row["verdict"]
        for row in records(apply_url_rules(pages, create_df(spark, RULE_SCHEMA, [])))
    ] == ["allow"]
    assert (
        apply_url_rules(
            create_df(spark, PAGE_SCHEMA, []),
            create_df(spark, RULE_SCHEMA, [("block", "test", None)]),
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 rules"):
        apply_url_rules(
            pages,
            create_df(
                spark, RULE_SCHEMA, [("deny", "test", "/"), ("block", None, "/")]
            ),
        )
