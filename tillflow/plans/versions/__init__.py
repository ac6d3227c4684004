"""Reports over the keyed table's commit log (`txn_versions`)."""
