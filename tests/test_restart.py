"""An extract cycle that stopped part-way is finished without sending anything twice."""

import pytest

from syncforge.plans import extract_jobs as ej
from syncforge.plans.common import DEFAULT_AS_OF
from syncforge.sources.parts import write_part


def _keys(messages):
    return sorted((r.topic, r.pk, r.LocationID) for r in messages.select("topic", "pk", "LocationID").collect())


@pytest.mark.parametrize("before", [True, False])
def test_stopped_cycle_is_finished(spark, small, tmp_path, before):
    """The stop comes before or after a table's messages were written; either way nothing counts as sent."""
    out = str(tmp_path / "cycle")

    def publish(messages, path, **part):
        fails = part["source"] == "patient_details"
        if not (fails and before):
            write_part(messages, path, **part)
        if fails:
            raise OSError("made up for the test")

    with pytest.raises(ExceptionGroup):
        ej.sync_cycle(spark, lambda name: ej.site_table(spark, small, name), out, DEFAULT_AS_OF, publish)
    want = _keys(ej.incremental_messages(spark, small))
    logged = _keys(ej.sent_rows(spark, out))
    assert 0 < len(logged) < len(want)
    assert _keys(ej.extract_restart(spark, small, out=out)) == want
    assert _keys(ej.extract_restart(spark, small, out=out)) == want == _keys(ej.sent_rows(spark, out))
