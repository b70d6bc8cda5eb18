"""DataFrame operators: preparation, ordering, seeding, assignment, Lloyd iterations, profiles, reports."""
