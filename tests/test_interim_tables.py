"""Tables that a job writes on its way go when nothing reads them any more."""

import os
from recsift.operators.interim import temporary


def test_a_temporary_table_is_removed_after_its_steps(spark):
    with temporary(spark.range(20)) as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert table.count() == 20 and os.path.isdir(folder)
    assert not os.path.exists(folder)
