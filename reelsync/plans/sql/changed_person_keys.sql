-- People modified after the person interval start.
SELECT id, modified FROM person WHERE modified > TIMESTAMPTZ '2021-07-15 08:30:00+00'
