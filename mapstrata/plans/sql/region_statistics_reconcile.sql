WITH land AS (
    SELECT DISTINCT ON (dataset, code)
        *,
        CASE WHEN aant_inw >= 0 THEN aant_inw::BIGINT END AS residents,
        CASE WHEN p_65_eo_jr >= 0 THEN p_65_eo_jr END AS elderly
    FROM (${census_records})
    WHERE water = 'NEE' AND NOT regexp_full_match(code, '[[:space:]]*')
    ORDER BY record_no
)
SELECT
    parent.dataset,
    parent.code,
    parent.residents AS published,
    count(member.code) AS n_neighbourhoods,
    count(member.code) - count(member.residents) AS n_unknown,
    sum(member.residents)::BIGINT AS summed,
    published - summed AS difference,
    sum(member.residents * member.elderly)
        / nullif(sum(member.residents) FILTER (member.elderly IS NOT NULL), 0) AS percent_65
FROM land parent
LEFT JOIN land member
    ON member.dataset = 'buurt' AND parent.code = if(parent.dataset = 'wijk', member.wk_code, member.gm_code)
WHERE parent.dataset != 'buurt'
GROUP BY parent.dataset, parent.code, parent.residents
