SELECT master_bol_id, invoice_number, time_text(p.invoice_date)::DATE AS invoice_date,
       count(*) AS line_count, count(*) - count(amount) AS unreadable_lines,
       try_cast(number_text(total_amount) AS DECIMAL(18, 4)) AS stated_total,
       ifnull(sum(amount), 0)::DECIMAL(28, 4) AS lines_total,
       (stated_total - lines_total)::DECIMAL(29, 4) AS difference
FROM (SELECT *, try_cast(number_text(charge_amount) AS DECIMAL(18, 4)) AS amount FROM price_charges) p
GROUP BY master_bol_id, invoice_queue, reason_code, invoice_number,
         p.invoice_date, invoice_weight, total_amount, settlement_total
HAVING abs(difference) >= 0.01
