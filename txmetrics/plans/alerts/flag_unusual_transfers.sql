-- The legs of at least twice their user's mean.
SELECT * FROM $self_scored_legs WHERE score >= 2
