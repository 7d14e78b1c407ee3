from collections import Counter

import pytest

from shelfwise.sinks.backup import TableBackups
from shelfwise.sources.tables import StoreTables
from tests.conftest import data_path


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("part_ids", [2, 1 << 14])
def test_each_backup_is_restored_and_stores_only_changes(spark, tmp_path, part_ids):
    schema = "id long, name string, other string"
    first = [(1, "a", None), (1, "a", None), (2, None, "a"), (3, "", None), (None, None, None), (None, None, None), (9, "z", "z"), (-5, "n", "n")]
    states = [
        (first, 8),
        (first, 0),
        (first + [(10, "new", None), (1, "a", None)], 2),
        ([r for r in first if r[0] != 9], 0),  # rows that go are not copied
        ([(2, "a", None) if r[0] == 2 else r for r in first], 2),  # a value that moves to the next column, and the return of 9
        ([], 0),
        (first, 8),
    ]
    backups = TableBackups(spark, str(tmp_path / "backups"), "id", part_ids)
    for state, copied in states:
        assert backups.take(spark.createDataFrame(state, schema)) == copied
    assert backups.last() == len(states)
    for number, (state, _) in enumerate(states, 1):
        assert rows(backups.restore(number)) == Counter(state)
        assert backups.verify(number)
    with pytest.raises(ValueError):
        backups.restore(len(states) + 1)


def test_a_backup_taken_again_replaces_itself(spark, tmp_path):
    backups = TableBackups(spark, str(tmp_path / "backups"), "id")
    one, two = spark.range(5), spark.range(3, 9)
    backups.take(one)
    assert backups.take(two) == backups.take(two, 2) == 4
    assert rows(backups.restore(1)) == rows(one) and rows(backups.restore(2)) == rows(two)


@pytest.mark.parametrize("name", ["products", "pos_sales", "customers", "employees"])
def test_store_tables_with_repeated_and_odd_rows(spark, tmp_path, name):
    table = StoreTables.read(spark, data_path("odd")).table(name)
    backups = TableBackups(spark, str(tmp_path / name), table.columns[0])
    assert backups.take(table) == table.count() and backups.take(table.repartition(3)) == 0
    assert rows(backups.restore(2)) == rows(table) and backups.verify(2)
