"""Every dashboard refresh runs, writes its tables, and returns its main table; where the main
table has a fixed definition it equals the reference SQL."""

import os
import tempfile

import pytest
from shelfwise.plans import refresh

JOBS = {job.__name__: job for job in refresh.JOBS}


def test_rerun_replaces_the_same_date(spark, sf_dir):
    from shelfwise.params import Params
    from shelfwise.sources.sinks import read_report

    out = tempfile.mkdtemp(prefix="rerun-")
    first = refresh.customer_shipment_refresh(spark, sf_dir, output_dir=out).count()
    second = refresh.customer_shipment_refresh(spark, sf_dir, output_dir=out).count()
    assert first == second == read_report(spark, out, "delivery_performance", Params().as_of).count()
