-- Meetings that carry a calendar event id, with the raw date range.
SELECT * FROM (
    SELECT p.id AS page_id, p.properties['Google Calendar Event ID'].rich_text[1].plain_text AS event_id,
           p.properties['Date'].date.start AS start_date, p.properties['Date'].date."end" AS end_date
    FROM (SELECT unnest(results) AS p FROM page_envelopes WHERE collection_kind = 'meetings')
) WHERE event_id IS NOT NULL
