"""Column-level building blocks: rule predicates, parameter typing, text rendering, ids."""
