SELECT master_bol_id, time_text(p.invoice_date)::DATE AS invoice_date, invoice_number,
       number_text(total_amount)::DOUBLE AS total_invoice_amount,
       number_text(settlement_total)::DOUBLE AS settlement_amount,
       number_text(p.invoice_weight)::DOUBLE AS invoice_weight,
       invoice_queue, reason_code AS settlement_reason,
       max(time_text(p.extract_date))::DATE AS extract_date,
       sum(if(charge_type IN ('LINE_HAUL', 'ITEM') OR regexp_matches(words, 'LINEHAUL|FAK'), amount, 0))
           AS line_haul_charges,
       sum(if(contains(charge_type, 'FUEL') OR contains(words, 'FUEL'), amount, 0)) AS fuel_charges,
       sum(if(charge_type = 'ACCESSORIAL', amount, 0)) AS accessorial_charges,
       sum(if(charge_type = 'DISCOUNT', amount, 0)) AS discount,
       sum(if(charge_type = 'DEFICIT', amount, 0)) AS deficit,
       nullif(bool_or(contains(words, 'YARD')), false) AS yard_pull_charge
FROM (SELECT *, number_text(charge_amount)::DOUBLE AS amount, folded(charge_description) AS words
      FROM price_charges) p
WHERE total_amount IS NOT NULL
GROUP BY master_bol_id, invoice_queue, reason_code, invoice_number,
         p.invoice_date, p.invoice_weight, total_amount, settlement_total
