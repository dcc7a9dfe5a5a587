"""The film results in plain DuckDB SQL. The tests compare the queries with them."""

_FINITE_SCORE = "case when isfinite(puntuacion) then puntuacion end"

CATALOG_BY_YEAR = "select * from films"

FILM_CATALOG_DUPLICATES = """
with entries as (
    select pelicula_id, anio,
           nullif(regexp_replace(trim(lower(titulo), ' '), ' +', ' ', 'g'), '') as title
    from films where pelicula_id is not null
), twins as (
    select a.pelicula_id, count(distinct b.pelicula_id) as n, min(b.pelicula_id) as first_twin_id
    from entries a join entries b using (title, anio)
    where a.pelicula_id <> b.pelicula_id group by a.pelicula_id
)
select pelicula_id, catalog_rows, coalesce(n, 0) as n_twins, first_twin_id
from (select pelicula_id, count(*) as catalog_rows from entries group by pelicula_id)
left join twins using (pelicula_id) where catalog_rows > 1 or n > 0
"""

RECENT_REVIEWS = "select * from film_reviews where fecha >= '2019-01-01'"

BEST_REVIEW_VERSIONS = f"""
select * from (select * replace ({_FINITE_SCORE} as puntuacion) from film_reviews)
qualify row_number() over (
    partition by pelicula_id, critico, fecha order by puntuacion desc nulls last, received_at) = 1
"""

REVIEW_UPSERT = f"""
select pelicula_id, critico, fecha, puntuacion, received_at
from ({BEST_REVIEW_VERSIONS}) where fecha >= '2019-01-01'
"""

REVIEW_KEEP_BEST = f"""
select pelicula_id, critico, fecha, max({_FINITE_SCORE}) as puntuacion, count(*) as n_versions
from ({RECENT_REVIEWS}) group by pelicula_id, critico, fecha
"""

_CHECKED_REVIEWS = """
select *,
       case when pelicula_id is null then 'no_film_id'
            when coalesce(trim(critico, ' '), '') = '' then 'no_critic'
            when not coalesce(strftime(try_cast(fecha as date), '%Y-%m-%d') = fecha
                              and length(fecha) = 10 and fecha >= '0001', false) then 'bad_date'
            when puntuacion is null or isnan(puntuacion) then 'no_score'
            when puntuacion not between 0 and 5 then 'score_out_of_range'
            when not exists (from films where films.pelicula_id = film_reviews.pelicula_id)
                then 'unknown_film' end as reason
from film_reviews
"""

REVIEW_VALIDATION = f"select * from ({_CHECKED_REVIEWS}) where reason is not null"

REVIEW_CATALOG_RECONCILE = """
with listed as (select pelicula_id, count(*) as n_rows from films group by pelicula_id),
received as (
    select pelicula_id, count(*) as received,
           count(*) filter (fecha is null or fecha < '2019-01-01') as filtered,
           count(distinct (critico, fecha)) filter (fecha >= '2019-01-01') as kept
    from film_reviews group by pelicula_id
)
select pelicula_id, coalesce(n_rows, 0) as catalog_rows, coalesce(received, 0) as n_received,
       coalesce(filtered, 0) as n_filtered, coalesce(received - filtered - kept, 0) as n_duplicates,
       coalesce(kept, 0) as n_kept,
       case when catalog_rows = 0 then 'not_in_catalog'
            when n_kept = 0 then 'no_reviews' else 'reported' end as status
from listed full join received using (pelicula_id) where pelicula_id is not null
"""

# Scores are counted in millionths, so that the mean can be rounded in integer arithmetic.
REVIEW_SUMMARY = f"""
select pelicula_id,
       (sign(total) * ((abs(total) + 5000 * n) // nullif(10000 * n, 0)))::double / 100
           as promedio_puntuacion,
       n as n_resenas, ultima_fecha_resena
from (
    select pelicula_id, sum(round(puntuacion * 1e6)::hugeint) as total, count(puntuacion) as n,
           max(fecha) as ultima_fecha_resena
    from ({REVIEW_KEEP_BEST}) where pelicula_id is not null group by pelicula_id
)
"""

REVIEWED_CATALOG = f"select * from films join ({REVIEW_SUMMARY}) using (pelicula_id)"

FILM_REPORT = f"select * exclude (pelicula_id) from ({REVIEWED_CATALOG})"

FILM_SCORE_RANK = f"""
select pelicula_id, n_resenas, promedio_puntuacion,
       rank() over (order by promedio_puntuacion desc) as score_rank,
       rank() over (order by n_resenas desc) as count_rank
from ({REVIEW_SUMMARY}) where n_resenas > 0
"""

_GENRES = "select distinct genero, pelicula_id from films where genero is not null"

GENRE_TOP_FILMS = f"""
select genero, pelicula_id, promedio_puntuacion, n_resenas,
       (rank() over (partition by genero order by promedio_puntuacion desc))::int as rank
from ({_GENRES}) join ({REVIEW_SUMMARY}) using (pelicula_id)
where n_resenas >= 5 qualify rank <= 10
"""

GENRE_YEARLY_SCORES = f"""
with used as (
    select *, try_cast(fecha[:4] as int) as review_year,
           avg(puntuacion) over (partition by fecha[:4]) as benchmark
    from ({REVIEW_KEEP_BEST}) where puntuacion is not null and regexp_matches(fecha, '^[0-9]{{4}}')
)
select genero, review_year, count(*) as n_resenas, avg(puntuacion) as mean_score,
       any_value(benchmark) as benchmark_score
from used join ({_GENRES}) using (pelicula_id) group by genero, review_year
"""

CRITIC_VS_CONSENSUS = f"""
with compared as (
    select critico, puntuacion,
           avg(puntuacion) over (
               partition by pelicula_id order by critico
               range between unbounded preceding and unbounded following exclude group) as consensus
    from ({REVIEW_KEEP_BEST})
    where puntuacion is not null and critico is not null and pelicula_id is not null
)
select critico, count(*) as n_resenas, avg(puntuacion) as mean_score,
       avg(consensus) as mean_consensus, avg(abs(puntuacion - consensus)) as mean_abs_gap
from compared where consensus is not null group by critico
"""

ALL_SIMILAR_FILMS = """
with audiences as (
    select *, count(*) over (partition by pelicula_id) as size
    from (select distinct pelicula_id, critico from film_reviews)
    where pelicula_id is not null and critico is not null qualify size >= 5
)
select a.pelicula_id as film_a, b.pelicula_id as film_b, count(*) as n_shared,
       count(*) / (a.size + b.size - count(*)) as similarity
from audiences a join audiences b using (critico) where a.pelicula_id < b.pelicula_id
group by film_a, film_b, a.size, b.size having similarity >= 0.5
"""
