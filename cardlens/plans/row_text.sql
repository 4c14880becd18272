-- All text columns of a transaction joined by spaces, nulls as 'nan'.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1)
SELECT network_transaction_id, concat_ws(' ',
    coalesce(network_transaction_id, 'nan'), coalesce(customer_id, 'nan'), coalesce(card_number, 'nan'),
    coalesce(cardholder_email, 'nan'), coalesce(device_id, 'nan'), coalesce(ip_address, 'nan'),
    coalesce(issuer_id, 'nan'), coalesce(issuer_bin, 'nan'), coalesce(authorization_decision, 'nan'),
    coalesce(response_code, 'nan'), coalesce(decline_reason, 'nan'), coalesce(authorization_code, 'nan'),
    coalesce(auth_3ds_result, 'nan'), coalesce(merchant_id, 'nan'), coalesce(merchant_name, 'nan'),
    coalesce(merchant_category_code, 'nan'), coalesce(merchant_country, 'nan'), coalesce(terminal_id, 'nan'),
    coalesce(acquirer_id, 'nan'), coalesce(acquirer_bin, 'nan'), coalesce(transaction_currency, 'nan'),
    coalesce(transaction_type, 'nan'), coalesce(entry_mode, 'nan'), coalesce(pos_condition_code, 'nan'),
    coalesce(network, 'nan')) AS text
FROM transactions
