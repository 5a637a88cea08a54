-- Rows whose int_score is more than 0.5 from the real score clamped to 0..5.
SELECT id, shard, score, int_score FROM web_docs
WHERE score IS NOT NULL AND int_score IS NOT NULL AND abs(int_score - least(greatest(score, 0.0), 5.0)) > 0.5
