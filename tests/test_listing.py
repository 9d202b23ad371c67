"""Listing text: cleaning, parsing, quarantine and cloud batch keys."""

from __future__ import annotations

from decimal import Decimal

from batchledger.operators import cloud
from batchledger.sources import listing as L
from tests import builders as B


def test_lines_are_cleaned_parsed_or_rejected(spark):
    # Listing lines made up for the test, in the shapes the listing tool prints.
    lines = [
        ("uploads", "MD_2023-07-04/a.ARW; Content Length: 512.00 MiB"),
        ("uploads", "INFO: MD_2023-07-04/b.ARW;  Content Length: 1.00 GiB"),
        ("uploads", "MD_2023-07-04/c.JPG; Content Length: 0.00 B"),
        ("uploads", "INFO: azcopy: A newer version is available"),
        ("uploads", "MD_2023-07-04/azcopy.log; Content Length: 1.00 KiB"),
        ("uploads", "MD_2023-07-04/a;b.ARW; Content Length: 1.00 KiB"),
        ("uploads", "MD_2023-07-04/d.ARW; no size"),
        ("uploads", "MD_2023-07-04/e.tar; Content Length: 1.00 TiB"),
        ("uploads", "MD_2023-07-04/f.ARW; Content Length: 3.00 MB"),
        ("uploads", "   "),
        ("uploads", ""),
        ("uploads", "Authenticating to destination using Azure AD"),
        ("uploads", "MD_2023-07-04/a.ARW; Content Length: 512.00 MiB"),
    ]
    df = B.listing(spark, lines)
    parsed = {(r.path, r.size_bytes) for r in L.listing_parse(df).collect()}
    assert parsed == {
        ("MD_2023-07-04/a.ARW", Decimal("536870912.00")),
        ("MD_2023-07-04/b.ARW", Decimal("1073741824.00")),
        ("MD_2023-07-04/c.JPG", Decimal("0.00")),
        ("MD_2023-07-04/e.tar", Decimal("1099511627776.00")),
    }
    rejects = {(r.line, r.reason) for r in L.listing_rejects(df).collect()}
    assert rejects == {
        ("MD_2023-07-04/a;b.ARW; Content Length: 1.00 KiB", "separator"),
        ("MD_2023-07-04/d.ARW; no size", "size"),
        ("MD_2023-07-04/f.ARW; Content Length: 3.00 MB", "unit"),
        ("Authenticating to destination using Azure AD", "separator"),
    }
    assert L.listing_scan(df).count() == len(lines) - 1
    assert L.listing_clean(df).count() == 8


def test_prefix_listing_keeps_short_lines_whole(spark):
    df = B.listing(spark, [("uploads", "A/b/c.ARW; Content Length: 1 B"), ("uploads", "A/x; Content Length: 1 B"),
                           ("uploads", "INFO: A/b/d.ARW; Content Length: 1 B")])
    got = {r.prefix for r in L.prefix_listing(df, 2).collect()}
    assert got == {"A/b", "A/x; Content Length: 1 B", "INFO: A/b"}
    assert {r.prefix for r in L.prefix_listing(df, 1).collect()} == {"A", "INFO: A"}


def test_cloud_batch_names(spark):
    names = ["MD_2023-07-04", "MD_2023-7-4", "MD_2023-02-30", "GA_2023-07-04", "MD-2024-04-11",
             "TX_2023-09-11_2", "md_2023-07-04", "NC_24-01-01"]
    df = B.listing(spark, [("uploads", f"{n}/x.ARW; Content Length: 1.00 B") for n in names])
    keyed = cloud.cloud_batch_key(L.listing_parse(df))
    assert {r.batch for r in keyed.collect()} == {"MD_2023-07-04", "MD_2023-7-4", "GA_2023-07-04", "md_2023-07-04"}
    allowed = cloud.site_allowlist(keyed, B.sites(spark))
    assert {r.batch for r in allowed.collect()} == {"MD_2023-07-04", "MD_2023-7-4"}


def test_sizes_are_exact_to_the_hundredth(spark):
    lines = [
        ("uploads", "MD_2023-07-04/a.ARW; Content Length: 1.005 KiB"),
        ("uploads", "MD_2023-07-04/b.ARW; Content Length: 0.333 MiB"),
        ("uploads", "MD_2023-07-04/c.ARW; Content Length: 7 B"),
        ("uploads", "MD_2023-07-04/d.ARW; Content Length: 2.5 GiB"),
        ("uploads", "MD_2023-07-04/e.ARW; Content Length: 123456789012345678901 B"),
        ("uploads", "MD_2023-07-04/f.ARW; Content Length: 90000.00 TiB"),
        ("uploads", "MD_2023-07-04/g.ARW; Content Length: 0.1234567 TiB"),
    ]
    df = B.listing(spark, lines)
    sizes = {r.path.rsplit("/", 1)[1]: r.size_bytes for r in L.listing_parse(df).collect()}
    assert sizes == {"a.ARW": Decimal("1029.12"), "b.ARW": Decimal("349175.81"), "c.ARW": Decimal("7.00"),
                     "d.ARW": Decimal("2684354560.00"), "e.ARW": Decimal("123456789012345678901.00"),
                     "f.ARW": Decimal("98956046499840000.00"), "g.ARW": Decimal("135742077176.85")}
    assert L.listing_rejects(df).count() == 0
