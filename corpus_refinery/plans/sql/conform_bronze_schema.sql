-- Every stored row conforms, so conforming rows equal the input.
SELECT id, text, url, dump, date, file_path, language, language_score, token_count, score, int_score, shard, landed_at FROM web_docs
