"""Reference implementations of the transaction dependency jobs."""

from collections import defaultdict

from tests.brute_force.capture import group_by


def find_connected_components(nodes, linked_node_sets):
    """Map each node to its connected component, given sets of directly linked nodes."""
    component_by_node = {node: {node} for node in nodes}
    for linked_nodes in linked_node_sets:
        *smaller, largest = sorted(
            {
                id(component_by_node[node]): component_by_node[node]
                for node in linked_nodes
            }.values(),
            key=len,
        )
        for node in set().union(*smaller):
            largest.add(node)
            component_by_node[node] = largest
    return component_by_node


def _iter_transaction_write_sets(capture):
    writes = group_by(capture.writes, lambda write: write.event.at)
    for transaction in capture.transactions:
        if transaction.events:
            yield transaction.opener, {
                write.key for event in transaction.events for write in writes[event.at]
            }


def conflict_groups(capture):
    transactions = list(_iter_transaction_write_sets(capture))
    writers_by_key = defaultdict(set)
    for txn_ix, (_, keys) in enumerate(transactions):
        for key in keys:
            writers_by_key[key].add(txn_ix)
    for txn_ix, component in find_connected_components(
        range(len(transactions)), writers_by_key.values()
    ).items():
        yield *transactions[txn_ix][0].at, *transactions[min(component)][0].at[1:], len(
            component
        )


def levels(capture):
    last_level_by_key = {}
    for begin_event, keys in _iter_transaction_write_sets(capture):
        level = 1 + max((last_level_by_key.get(key, 0) for key in keys), default=0)
        last_level_by_key.update(dict.fromkeys(keys, level))
        yield *begin_event.at, level, len(keys)


def linked_table_groups(capture):
    table_sets = {
        frozenset(event.table for event in txn.events)
        for txn in capture.transactions
        if txn.events
    }
    for table, component in find_connected_components(
        {event.table for event in capture.events}, table_sets
    ).items():
        neighbours = {
            other for tables in table_sets if table in tables for other in tables
        } - {table}
        yield *table, *min(component), len(component), len(neighbours)
