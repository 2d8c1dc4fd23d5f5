-- uses: judged_offers
SELECT table_name, key_value FROM judged_offers WHERE is_loaded
