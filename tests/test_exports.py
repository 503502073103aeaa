"""Pages of an email service, from import to report: broken, repeated and odd pages."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from memberlens.__main__ import main
from memberlens.plans import engagement as eng
from memberlens.plans.exports import engagement_from_exports, imported_tables, published_engagement
from memberlens.sources import pages
from memberlens.sources.tables import Tables


def campaign(i, name, sent):
    return {"id": i, "attributes": {"name": name, "status": "Sent", "send_time": sent, "created_at": sent}}


def detail(i, audiences, messages):
    return {"data": {"id": i, "attributes": {"audiences": {"included": audiences}},
                     "relationships": {"campaign-messages": {"data": [{"id": m} for m in messages]}}}}


def event(i, at, profile, message):
    return {"id": i, "attributes": {"datetime": at, "event_properties": message and {"$message": message}},
            "relationships": {"profile": {"data": profile and {"id": profile}}}}


# Made up for the tests.
PAGES = {
    "campaigns/channel=email": [{"data": [campaign("c1", "News 1", "2024-01-01T00:00:00Z")]},
                                {"data": [campaign("c2", "News 2", "2024-01-08T00:00:00Z"), campaign("c1", "News 1", "2024-01-01T00:00:00Z")]}],
    "campaign_details": [detail("c1", ["s"], ["m1"]), detail("c2", ["s"], ["m2", None, ""])],
    "profiles/kind=segment/audience_id=s": [{"data": [{"id": "p1", "attributes": {"email": "Ann@x.org"}}]},
                                            {"data": [{"id": "p2", "attributes": {"email": "bo@x.org"}}]}],
    "profiles/kind=list/audience_id=e": [{"data": []}],
    "metrics": [{"data": [{"id": "o", "attributes": {"name": "Opened Email"}}, {"id": "k", "attributes": {"name": "Clicked Email"}}]}],
    "events/metric_id=o": [{"data": [event("1", "2024-01-02T08:00:00+01:00", "p1", "m1"), event("2", "2024-01-09T00:00:00Z", "p1", "m2")]},
                           {"data": [event("2", "2024-01-09T00:00:00Z", "p1", "m2"), event("3", "yesterday", "p1", "m2")]}],
    "events/metric_id=k": [{"data": [event("4", "2024-01-09T00:00:00Z", "p2", "m2"), event("5", "2024-01-09T00:00:00Z", None, None)]}],
}
# No click names News 1, so the one on News 2 inside its window counts for both.
REPORT = [("ann@x.org", 2, 0), ("bo@x.org", 0, 2)]
NEWS = eng.EngagementParams(search="News")


def write(root: Path, pages: dict[str, list]) -> str:
    for folder, lines in pages.items():
        (root / folder).mkdir(parents=True, exist_ok=True)
        (root / folder / "pages.json").write_text("".join(json.dumps(line) + "\n" for line in lines))
    return str(root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_and_tables(spark, tmp_path):
    exports, out = write(tmp_path / "pages", PAGES), str(tmp_path / "out")
    assert published_engagement(spark, out) is None
    assert rows(engagement_from_exports(spark, exports, out, NEWS)) == REPORT
    tables = Tables(spark, imported_tables(spark, out))
    assert sorted(r["id"] for r in tables.campaigns.collect()) == ["c1", "c2"]
    assert tables.campaigns.where("id = 'c2'").first()["message_ids"] == ["m2"]
    assert tables.email_events.count() == 4 and tables.audience_members.count() == 3
    rejected = spark.read.parquet(f"{tables.root}/rejected_events.parquet")
    assert [r["datetime_text"] for r in rejected.collect()] == ["yesterday"]


def test_pages_exported_twice_or_in_another_order_change_nothing(spark, tmp_path):
    twice = {folder: [*reversed(lines), *lines] for folder, lines in PAGES.items()}
    exports, out = write(tmp_path / "pages", twice), str(tmp_path / "out")
    assert rows(engagement_from_exports(spark, exports, out, NEWS)) == REPORT


@pytest.mark.parametrize("folder", list(PAGES))
def test_a_broken_page_fails_the_run_and_keeps_the_report(spark, tmp_path, folder):
    exports, out = write(tmp_path / "pages", PAGES), str(tmp_path / "out")
    if folder == "events/metric_id=o":  # once is enough: there is something to keep
        engagement_from_exports(spark, exports, out, NEWS)
    path = tmp_path / "pages" / folder / "pages.json"
    (tmp_path / "pages" / folder / ".pages.json.crc").unlink(missing_ok=True)
    path.write_text(path.read_text().rstrip()[:-9])
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        engagement_from_exports(spark, exports, out, NEWS)
    kept = published_engagement(spark, out)
    assert rows(kept) == REPORT if folder == "events/metric_id=o" else kept is None


def test_a_campaign_on_two_pages_stays_one_row(spark, tmp_path):
    root = write(tmp_path, PAGES)
    found = pages.read_campaign_pages(spark, f"{root}/campaigns", f"{root}/campaign_details")
    assert sorted(r["id"] for r in found.collect()) == ["c1", "c2"]


def test_whole_events_are_shuffled_once_into_ranges_of_time(spark, tmp_path):
    listed = [event(f"e{n}", f"2024-01-{1 + n * 7 % 28:02}T00:00:{n % 60:02}Z", "p1", "m1") for n in range(280)]
    root = write(tmp_path, {**PAGES, "events/metric_id=o": [{"data": listed}, {"data": listed}], "events/metric_id=k": [{"data": []}]})
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        good, _ = pages.read_event_pages(spark, f"{root}/events", f"{root}/metrics")
        found = [part for part in good.select("event_id", "datetime", "day").rdd.glom().collect() if part]
    finally:
        spark.conf.set(setting, "true")
    assert sorted(r["event_id"] for part in found for r in part) == sorted(e["id"] for e in listed)
    assert all([r["day"] for r in part] == sorted(r["day"] for r in part) for part in found)
    spans = sorted((min(r["datetime"] for r in part), max(r["datetime"] for r in part)) for part in found)
    assert len(spans) > 1 and all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))


def test_an_event_exported_with_two_times_is_kept_once_at_the_earlier(spark, tmp_path):
    later, earlier = (event("1", f"2024-01-{day}T00:00:00Z", "p1", "m1") for day in ("20", "03"))
    root = write(tmp_path, {**PAGES, "events/metric_id=o": [{"data": [later]}, {"data": [earlier, later, event("2", "2024-01-20T00:00:00Z", "p1", "m1")]}],
                            "events/metric_id=k": [{"data": []}]})
    good, _ = pages.read_event_pages(spark, f"{root}/events", f"{root}/metrics")
    assert sorted((r["event_id"], str(r["day"])) for r in good.collect()) == [("1", "2024-01-03"), ("2", "2024-01-20")]


@pytest.mark.parametrize("arguments", [
    ["pages", "--out", "x"], ["report", "--tables", "x", "--name", "nothing"], ["report", "--tables", "x", "--name", "points_ledger", "--n", "3"],
    ["report", "--tables", "x", "--name", "DataFrame"], ["refresh", "--tables", "x", "--out", "y", "--search", "z"]])
def test_command_line_refuses_what_it_does_not_know(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "error:" in capsys.readouterr().err
