-- uses: stated_facts
SELECT * EXCLUDE (log_kind) FROM stated_facts WHERE log_kind = 'main'
