"""The warehouse: table schemas, row conforming, partition writes and maintenance."""
