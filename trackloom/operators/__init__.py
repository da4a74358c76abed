"""Domain-agnostic DataFrame operators: matching, numbering, ranking, pairs, graphs."""
